import base64
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from resettle.functions.conversions import (
    date_to_text,
    hour_start,
    round_to_int,
    to_json_text,
)
from resettle.functions.encoding import base64_flat, base64_lines, base64_lines_length
from resettle.functions.paths import blob_path, is_plain_name
from resettle.functions.predicates import is_active, is_tenant_created_or_shared
from tests.support import session_settings, collect_sorted_tuples


def apply_column_function(spark, function, data_type, values):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        result for _, result in collect_sorted_tuples(df, "n", function(F.col("value")))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "decimal(14,2)",
            {
                Decimal("2.5"): 3,
                Decimal("3.5"): 4,
                Decimal("-2.5"): -3,
                Decimal("2.7"): 3,
                None: None,
            },
        ),
        (
            "decimal(14,2)",
            {Decimal("2147483647.49"): 2**31 - 1, Decimal("2147483647.5"): None},
        ),
        (
            "decimal(14,2)",
            {Decimal("-2147483648.5"): None, Decimal("999999999999.99"): None},
        ),
        (
            "double",
            {
                2.5: 2,
                3.5: 4,
                -2.5: -2,
                2.7: 3,
                -2147483648.5: -(2**31),
                2147483647.5: None,
            },
        ),
        (
            "double",
            {
                float("nan"): None,
                float("inf"): None,
                float("-inf"): None,
                3000000000.2: None,
            },
        ),
        ("bigint", {7: 7, 2**31: None}),
    ],
)
def test_rounding_mode_depends_on_data_type(spark, ansi, kind, cases):
    source_type = spark.createDataFrame([], f"value {kind}").schema["value"].dataType
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(
            spark, lambda value: round_to_int(value, source_type), kind, cases
        ) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_date_and_hour_conversions_ignore_session_time_zone(spark, zone):
    timestamps = ["2020-01-02 23:59:59.5", "2024-03-10 02:30:00", "0099-01-01 00:00:00"]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        dates = apply_column_function(
            spark,
            lambda text: date_to_text(text.cast("timestamp_ntz")),
            "string",
            timestamps,
        )
        hours = apply_column_function(
            spark,
            lambda text: hour_start(text.cast("timestamp_ntz")).cast("string"),
            "string",
            timestamps,
        )
    assert dates == ["2020-01-02", "2024-03-10", "0099-01-01"]
    assert hours == [
        "2020-01-02 23:00:00",
        "2024-03-10 02:00:00",
        "0099-01-01 00:00:00",
    ]


@pytest.mark.parametrize("chunked", ["true", "false"])
def test_base64_matches_standard_library(spark, chunked):
    contents = [random.Random(size).randbytes(size) for size in (*range(240), 100_000)]
    expected_flat = [base64.b64encode(content).decode() for content in contents]
    expected_wrapped = [base64.encodebytes(content).decode() for content in contents]
    with session_settings(spark, {"spark.sql.chunkBase64String.enabled": chunked}):
        assert (
            apply_column_function(spark, base64_flat, "binary", contents)
            == expected_flat
        )
        assert apply_column_function(
            spark, base64_lines, "binary", [*contents, None]
        ) == [*expected_wrapped, None]
    assert apply_column_function(
        spark, base64_lines_length, "bigint", map(len, contents)
    ) == list(map(len, expected_wrapped))


def test_json_keeps_null_fields(spark):
    [text] = apply_column_function(
        spark, to_json_text, "array<struct<a:string,b:int>>", [[('"\n', None)]]
    )
    assert json.loads(text) == [{"a": '"\n', "b": None}]


def test_is_plain_name_accepts_only_two_segment_ascii_paths(spark):
    safe = ["ab/cdef", "_a/.b", "a/...", "..a/b-c", f"a/{'x' * 200}"]
    unsafe = [None, "", "a", "/a/b", "a/b/c", "../a", "a/..", "./a", "a/.", "a//b"]
    unsafe += ["a/b\n", "a/é", "a\\b/c", f"a/{'x' * 201}"]
    assert apply_column_function(spark, is_plain_name, "string", safe + unsafe) == [
        True
    ] * len(safe) + [False] * len(unsafe)


def test_blob_path_resolves_only_names_within_root(spark):
    valid_names = ["a/b", "top", "a/b/c", "a/with space", "é/..x", "x" * 201]
    invalid_names = [None, "", "/a/b", "..", "../b", "a/../../b", "a/..", "a\0b"]
    paths = apply_column_function(
        spark,
        lambda name: blob_path("/store/", name),
        "string",
        valid_names + invalid_names,
    )
    assert paths == [f"/store/{name}" for name in valid_names] + [None] * len(
        invalid_names
    )


def test_shared_departments_are_in_scope_even_if_built_in(spark):
    df = spark.createDataFrame(
        [(1, 1), (2, None), (3, 1), (4, 2), (5, None)], "id bigint, company_id bigint"
    )
    assert collect_sorted_tuples(
        df.filter(is_tenant_created_or_shared(1, 2)), "id"
    ) == [(2,), (3,), (5,)]


def test_null_active_flag_is_treated_as_archived(spark):
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "id int, active boolean"
    )
    assert collect_sorted_tuples(df.filter(~is_active()), "id") == [(2,), (3,)]
