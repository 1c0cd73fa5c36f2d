"""Check that sketch and sample estimates stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rowsieve.plans import sampling
from rowsieve.plans.sales import SALES_COLUMNS
from rowsieve.queries import ingest_sql, profiles, validation_sql
from rowsieve.queries.validation import sampled_quality_score
from tests.support import connect_duckdb, records, collect_sorted_rows, make_sales_df


@pytest.fixture(scope="module", params=["sf0.1", "hostile", "empty"])
def data_dir(request, data_root) -> str:
    if request.param == "sf0.1":
        return str(data_root / request.param)
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def columns(data_dir) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/sales_raw.parquet").to_pydict()


def test_column_profile(spark, data_dir, columns):
    profile = collect_sorted_rows(profiles.approx_column_profile(spark, data_dir))
    assert [name for name, *_ in profile] == sorted(SALES_COLUMNS)
    for name, n_non_null, n_distinct, min_length, max_length in profile:
        values = [value for value in columns[name] if value is not None]
        lengths = list(map(len, values)) or [None]
        assert (n_non_null, min_length, max_length) == (
            len(values),
            min(lengths),
            max(lengths),
        )
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_values(spark, data_dir, columns):
    approx_counts = {
        (c, v): n
        for c, v, n in collect_sorted_rows(
            profiles.approx_frequent_values(spark, data_dir)
        )
    }
    n_rows = len(columns["row_id"])
    exact_counts = Counter(
        (name, value)
        for name in profiles.IDENTIFYING_COLUMNS
        for value in columns[name]
        if value is not None
    )
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * n_rows
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.001 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.0004 * n_rows


def test_price_quantiles(spark, data_dir, columns):
    with connect_duckdb(data_dir) as connection:
        prices = {
            row[0]: row[1]
            for row in connection.execute(ingest_sql.PARSE_NUMBER).fetchall()
        }
    groups = defaultdict(list)
    for row_id, category in zip(columns["row_id"], columns["category"]):
        if prices[row_id] is not None:
            groups[False, category].append(prices[row_id])
            groups[True, None].append(prices[row_id])

    rows = records(profiles.approx_price_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row["is_total"], row["category"]])
        assert row["n_prices"] == len(values)
        assert row["n_outliers"] == sum(value > 3 * row["p99"] for value in values)
        tolerance = 0.001 * len(values) + 1
        for name, probability in profiles.PRICE_QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_sampled_score(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        [(n_rows, *_, exact_score)] = connection.execute(
            validation_sql.QUALITY_SCORE
        ).fetchall()
    [(n_total, n_sampled, estimate)] = collect_sorted_rows(
        sampled_quality_score(spark, data_dir)
    )
    assert n_total == n_rows
    assert abs(n_sampled - n_rows / 10) <= 0.005 * n_rows + 2 * math.sqrt(n_rows)
    if n_rows:
        assert abs(estimate - exact_score) <= 1.5 + 200 / math.sqrt(n_sampled)
    else:
        assert estimate is None


def test_sampled_duplicates_are_not_counted_as_clean(spark, provinces):
    sales_df = make_sales_df(
        spark, *({"order_id": f"ORD{n % 5000}"} for n in range(20_000))
    )
    [(_, n_sampled, score)] = collect_sorted_rows(
        sampling.estimate_score(sales_df, provinces, 0.1, seed=1)
    )
    assert n_sampled == pytest.approx(2000, abs=400)
    assert score == pytest.approx(25, abs=5)


def test_sample_membership_is_independent_of_other_rows(spark, small, provinces):
    sales_df = spark.read.parquet(f"{small}/sales_raw.parquet")
    input_dfs = (
        sales_df.filter("row_id % 9 = 0"),
        sales_df.filter("row_id % 9 <> 0"),
        sales_df,
    )
    n_subset, n_complement, n_full = (
        sampling.estimate_score(df, provinces, 0.1, 1).first().n_sampled
        for df in input_dfs
    )
    assert n_subset + n_complement == n_full


def test_sample_is_independent_of_partitioning(spark, small, provinces):
    sales_df = spark.read.parquet(f"{small}/sales_raw.parquet")
    original_result, repartitioned_result = (
        collect_sorted_rows(sampling.estimate_score(df, provinces, 0.1, seed=1))
        for df in (sales_df, sales_df.repartition(5, "email"))
    )
    assert original_result == repartitioned_result
