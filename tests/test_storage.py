"""Tests for directory listing."""

from __future__ import annotations

from wattledger.sources.storage import Folder


def test_listing_preserves_special_characters_in_names(spark, tmp_path):
    names = ["_staged", "a b", "a%20b", "a,b", "day=2025-03-01", "two\nlines", "x#y?z"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == names
    assert folder.partition_values("day") == ["2025-03-01"]
    assert (folder / "a b").names() == (folder / "absent").names() == []
