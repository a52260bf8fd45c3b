"""End-to-end batch jobs that write to an output directory.

Each job writes only to named subdirectories of its output directory, and a rerun overwrites them.
It returns its main result, read back from the written output.
"""
