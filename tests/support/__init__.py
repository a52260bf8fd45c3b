"""Shared test utilities: synthetic data, pure-Python reference implementations and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.duck", "tests.support.frames")
