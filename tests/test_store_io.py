"""Round trips through the page store and its CSV export."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os

import pytest
from pagetide.schemas import BLACKLIST, DELIVERY
from pagetide.sources import blacklist as blacklist_source
from pagetide.sources import fetch, store


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet") or n.endswith(".csv"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def _views(spark, rows):
    landed = dt.datetime(2031, 3, 4)
    return spark.createDataFrame(
        [(dt.datetime(2031, 3, 3, h), d, t, v, 0, landed) for h, d, t, v in rows], DELIVERY)


def _pages(spark, path):
    return sorted((r.hour, r.page_title) for r in store.scan_store(spark, path).collect())


def test_an_incomplete_download_is_not_kept(scratch_dir, monkeypatch):
    source = io.BytesIO(b"half")
    source.headers = {"Content-Length": "8"}
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda *a, **k: source)
    target = os.path.join(scratch_dir, "file.gz")
    assert fetch._copy_one("http://dumps.example/file.gz", target, 1.0)[0] == "failed"
    assert os.listdir(scratch_dir) == []


def test_exclusion_list_is_read_from_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "blacklist.txt")
    with open(path, "w") as f:
        f.write('fr Home\nfr "Quoted\nde\n')
    rows = blacklist_source.scan_blacklist(blacklist_source.scan_blacklist_file(spark, path))
    assert sorted(tuple(r) for r in rows.collect()) == [("fr", '"Quoted'), ("fr", "Home")]
