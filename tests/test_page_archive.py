"""Packing of page files, all made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from vacancyscope.sources.page_archive import archived_pages, deal_to_parts, list_files, pack_pages, read_archive, read_files


def _save(folder, files):
    for name, content in files.items():
        path = folder / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(content)


def _parts(archive):
    rows = archive.select("file_path", "part", F.length("content").alias("n")).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.part, []).append(r.n)
    return {r.file_path: r.part for r in rows}, sizes


def test_every_file_is_packed_once(spark, tmp_path):
    random.seed(1)
    pages, archive = tmp_path / "my pages", f"{tmp_path}/archive"
    first = {f"crawl_1/w{i % 3}/AAA{i:03d}": random.randbytes(random.randrange(400)) for i in range(200)}
    first |= {"crawl_1/_SUCCESS": b"", "crawl_1/.DS_Store": b"x", "top.html": b"<h1>", "crawl_1/é #1%20.html": b"e", "crawl_1/large": b"L" * 5000,
              "crawl_1/larger": b"L" * 501}
    _save(pages, first)
    packed = pack_pages(spark, str(pages), archive, 1000)
    assert {r.file_path[1:]: bytes(r.content) for r in packed.collect()} == first
    layout = {r.file_path: (r.file_name, r.crawl, r.size_bytes) for r in archived_pages(packed).collect()}
    assert layout["/crawl_1/large"] == ("large", "crawl_1", 5000) and layout["/top.html"] == ("top.html", None, 4)
    places, sizes = _parts(packed)
    assert len(sizes[places["/crawl_1/large"]]) == len(sizes[places["/crawl_1/larger"]]) == 1
    shared = [sum(own) for own in sizes.values() if max(own) <= 500]
    assert len(shared) > 10 and max(shared) <= 1500 and sum(n < 500 for n in shared) <= 1

    # A new crawl adds parts; running again adds nothing.
    second = {f"crawl_2/BBB{i:03d}": b"b" * 300 for i in range(10)}
    _save(pages, second)
    again = pack_pages(spark, str(pages), archive, 1000)
    later, _ = _parts(again)
    assert {p: later[p] for p in places} == places and len(later) == len(first) + 10
    assert min(part for path, part in later.items() if "crawl_2" in path) > max(places.values())
    assert pack_pages(spark, str(pages), archive, 1000).count() == len(later)
    assert read_archive(spark, f"{tmp_path}/none").collect() == []


def test_parts_of_many_small_files_are_even(spark):
    files = spark.range(100_000).select(F.concat(F.lit("/c/"), F.xxhash64("id").cast("string")).alias("file_path"),
                                        F.pmod(F.xxhash64("id"), F.lit(3000)).alias("size_bytes"))
    sizes = deal_to_parts(files, 1_000_000).join(files, "file_path").groupBy("part").agg(F.sum("size_bytes").alias("n"), F.count("*").alias("k"))
    found = sorted(r.n for r in sizes.collect())
    assert len(found) > 100 and found[1] >= 500_000 and found[-1] <= 1_500_000


def test_pages_are_handed_on_in_small_batches(tmp_path):
    class Files:
        """Stands for a table of files and gives back the function that would run on it."""

        def select(self, *_):
            return self

        def mapInArrow(self, read, _):
            return read
    _save(tmp_path, {f"AAA{i:03d}": b"x" * 500_000 for i in range(40)})
    names = pa.RecordBatch.from_pydict({"file_path": [f"/AAA{i:03d}" for i in range(40)], "part": [0] * 40})
    batches = list(read_files(Files(), str(tmp_path))(iter([names])))
    assert sum(b.num_rows for b in batches) == 40 and max(b.nbytes for b in batches) < 4_000_000


def test_tasks_share_the_folders_below_a_single_one(spark, tmp_path):
    _save(tmp_path, {f"data/ads/crawl_{i}/w0/AAA{i:03d}": b"x" for i in range(40)})
    files = list_files(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.file_path for r in files) == sorted(f"/data/ads/crawl_{i}/w0/AAA{i:03d}" for i in range(40))
    assert len({r.task for r in files}) > 1
