"""Standard licence notice templates for :mod:`cobasket.llm.licenses`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Phrases that identify a licence anywhere in a document, mapped to its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# One-line notices are generated by combining each prefix with each licence name.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")
_LICENSE_NAMES = {
    "agpl": ["the GNU Affero General Public License"],
    "apache": ["the Apache License"],
    "bsd": ["the BSD License"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC"],
    "cc-by-nd": ["CC BY-ND"],
    "cc-by-sa": ["CC BY-SA"],
    "cc0": ["CC0"],
    "gpl": ["the GNU General Public License"],
    "lgpl": ["the GNU Lesser General Public License"],
    "mit": ["the MIT License"],
    "mpl": ["the Mozilla Public License"],
}

# A distinctive sentence from each licence's standard text or file header.
_STANDARD_TEXTS = {
    "all-rights-reserved": "All rights reserved.",
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

NOTICES = [
    *_STANDARD_TEXTS.items(),
    *(
        (label, f"{prefix} {name}")
        for label, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
]


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return :data:`NOTICES` as a DataFrame with ``label`` and ``text`` columns."""
    notices = array(*(struct(lit(label), lit(text)) for label, text in NOTICES))
    return spark.range(1, numPartitions=1).select(inline(notices)).toDF("label", "text")
