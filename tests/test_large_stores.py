"""Tests for file stores too large to shuffle, files too large for one task, and directories too large to list at once."""

import base64
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyarrow import fs

from resettle.exports.payloads import export_payload_pieces, pack_filestore
from resettle.plans import stages
from resettle.sources import filestore
from resettle.sources.filestore import (
    BucketedFiles,
    DirectoryFileStore,
    PackedFileStore,
)
from resettle.sources.tables import open_source
from resettle.store import TableStore
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    physical_plan,
    collect_sorted_tuples,
    unpack_files,
)

FILE_STAGES = (
    stages.migrate_employee_photos,
    stages.migrate_employee_documents,
    stages.migrate_contract_attachments,
)


def get_exchange_and_sort_columns(df):
    """Return the input columns of every shuffle, broadcast and sort in the physical plan."""
    inputs = re.findall(
        r"\) (?:\w*Exchange|Sort)\b.*\nInput \[\d+\]: (.*)", physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def packed(spark, sample, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("files")
    pack_filestore(
        spark,
        open_source(spark, sample, unpack_files(sample, base_dir / "loose")),
        base_dir / "it's packed",
    )
    return str(base_dir / "it's packed")


def test_bucketed_store_matches_table_store_without_shuffling_content(
    spark, as_if_large, sample, packed
):
    source = open_source(spark, sample, packed)
    bucketed_store = source.files()
    table_store = PackedFileStore(source.table("filestore"))
    attachments_df = source.table("ir_attachment").select("store_fname", "id")
    assert isinstance(bucketed_store, BucketedFiles) and not spark.catalog.listTables()
    assert "content" in get_exchange_and_sort_columns(
        table_store.with_content(attachments_df)
    )
    assert (
        "content"
        not in get_exchange_and_sort_columns(
            bucketed_store.with_content(attachments_df)
        )
        >= {"slot"}
    )
    for method in "with_content", "with_size", "with_presence":
        assert to_multiset(
            getattr(bucketed_store, method)(attachments_df).toArrow()
        ) == to_multiset(getattr(table_store, method)(attachments_df).toArrow())
    assert to_multiset(bucketed_store.read_all().toArrow()) == to_multiset(
        table_store.read_all().toArrow()
    )


def test_small_lookup_prunes_buckets(spark, sample, packed):
    source = open_source(spark, sample, packed)
    orphan_file = (
        source.table("filestore")
        .join(source.table("ir_attachment"), "store_fname", "left_anti")
        .first()
    )
    fetched_df = source.files().with_content(
        spark.range(1).selectExpr(f"'{orphan_file.store_fname}' AS store_fname")
    )
    assert re.search("SelectedBucketsCount: [12] out of", physical_plan(fetched_df))
    assert collect_sorted_tuples(fetched_df, "store_fname", "content") == [
        tuple(orphan_file)
    ]


@pytest.mark.parametrize("crowded", ["'0'", "'missing'", "NULL"])
def test_hot_filename_is_distributed_across_buckets(spark, as_if_large, crowded):
    file_store = PackedFileStore(
        spark.range(3000).selectExpr(
            "string(id) AS store_fname", "binary(string(id)) AS content"
        )
    )
    skewed_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", f"if(id % 3 = 0, {crowded}, string(id)) AS store_fname"
    )
    fetched_df = file_store.pack_into(TableStore(spark), skewed_df).with_content(
        skewed_df
    )
    assert largest_partition_fraction(fetched_df) < 0.2
    assert to_multiset(fetched_df.toArrow()) == to_multiset(
        file_store.with_content(skewed_df).toArrow()
    )


def test_table_too_large_to_filter_is_bucketed_once_for_all_flows(
    spark, as_if_large, data_dir, monkeypatch
):
    pack_calls, original_pack = [], filestore.pack
    monkeypatch.setattr(
        filestore, "pack", lambda *args: pack_calls.append(original_pack(*args))
    )
    source = open_source(spark, data_dir / "sf0.001")
    assert (
        all(flow(spark, source).count() for flow in FILE_STAGES)
        and len(pack_calls) == 1
    )
    assert "content" not in get_exchange_and_sort_columns(
        source.files().with_content(source.table("ir_attachment"))
    )


def test_file_chunks_reassemble_into_plain_and_mime_base64(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(filestore, "_CHUNK_BYTES", 1000)
    contents = {
        f"ab/{size}": random.Random(size).randbytes(size)
        for size in (0, 1, 113, 114, 115, 912, 913, 100_000)
    }
    source_dir = tables(
        filestore=[
            {"store_fname": name, "content": content}
            for name, content in contents.items()
        ]
    )
    files_root = unpack_files(source_dir, tmp_path)

    chunks = collect_sorted_tuples(
        export_payload_pieces(
            spark, open_source(spark, source_dir, files_root), lines=2
        )
    )
    assert chunks == collect_sorted_tuples(
        export_payload_pieces(spark, source_dir, lines=2)
    )
    for name, content in contents.items():
        _, sizes, indices, plain, mime = zip(
            *(chunk for chunk in chunks if chunk[0] == name)
        )
        assert (
            set(sizes) == {len(content)}
            and indices == tuple(range(len(indices)))
            and max(map(len, plain)) <= 152
        )
        assert "".join(plain).encode() == base64.b64encode(content)
        assert "".join(mime).encode() == base64.encodebytes(content)
    assert (
        largest_partition_fraction(
            DirectoryFileStore(spark, files_root)
            .read_pieces(114)
            .filter("n_bytes = 100000")
        )
        < 0.2
    )


def measure_peak_memory(batches):
    tracemalloc.start()
    try:
        return (
            sum(batch.num_rows for batch in batches),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_task_loads_only_its_byte_range_of_file_over_2gb(tmp_path):
    size, chunk_bytes = 5 << 30, 57 << 10
    with open(tmp_path / "sparse", "wb") as file:
        file.seek(size - 3)
        file.write(b"end")

    def read_last_range(n_bytes):
        request_batch = pa.record_batch(
            {
                "store_fname": ["sparse"],
                "n_bytes": [n_bytes],
                "piece": [size // chunk_bytes - 3],
            }
        )
        return filestore._read_ranges(
            fs.LocalFileSystem(), str(tmp_path), chunk_bytes, 8, iter([request_batch])
        )

    n_chunks, peak = measure_peak_memory(read_last_range(size))
    assert (
        n_chunks == 4
        and peak < 2 << 20
        and next(read_last_range(size))["content"][3].as_py().endswith(b"\0end")
    )
    with pytest.raises(OSError, match="changed"):
        next(read_last_range(size - 1))


def test_listing_memory_stays_bounded_as_directory_grows(tmp_path, monkeypatch):
    monkeypatch.setattr(filestore, "_CHUNK_NAMES", 100)
    peaks = []
    for n_files in 1000, 8000:
        for i in range(n_files):
            (tmp_path / f"{i:040}").touch()
        root_batches = iter([pa.record_batch({"name": [""]})])
        n_listed, peak = measure_peak_memory(
            filestore._list_entries(fs.LocalFileSystem(), str(tmp_path), root_batches)
        )
        assert n_listed == n_files
        peaks.append(peak)
    assert peaks[1] < 1.2 * peaks[0]
