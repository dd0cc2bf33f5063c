"""Target file sizes and file counts for table partitions."""

from __future__ import annotations

TARGET_FILE_BYTES = 128 << 20

SHUFFLE_BYTES_PER_FILE = 4 * TARGET_FILE_BYTES
"""Rows take about four times as many bytes in a shuffle as in a columnar file."""


def is_compact(num_files: int, total_bytes: int, target_file_bytes: int) -> bool:
    """Return whether the files average at least half the target size, allowing for one remainder file."""
    return (num_files - 1) * target_file_bytes <= 2 * total_bytes


def estimate_num_files(total_bytes: int, target_file_bytes: int) -> int:
    """Return the file count that brings the average file size closest to the target."""
    return max(round(total_bytes / target_file_bytes), 1)
