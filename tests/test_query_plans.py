"""Physical plan tests for scalability: shuffle count, column pruning and predicate pushdown."""

import re
from datetime import datetime

import pytest

from ordertide.models.fact import build_fact_orders
from ordertide.models.staging import (
    duplicate_rows,
    find_duplicates_for_new_rows,
    add_quality_flags,
)
from ordertide.queries.catalog import QUERIES
from ordertide.queries.common import open_order_source, read_staged_orders
from tests.plans import physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with untruncated plans and auto-broadcast disabled to mimic large tables."""
    plan_session = spark.newSession()
    plan_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return plan_session


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_wide_fact_rows_are_shuffled_once(session, data_dir):
    staged_df = read_staged_orders(session, data_dir)
    plan = physical_plan(
        build_fact_orders(staged_df, duplicate_rows(add_quality_flags(staged_df)))
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys == ["order_id", "order_id", "customer_id"]


def test_merge_shuffles_only_rows_matching_batch_business_keys(session, data_dir):
    staged_df = read_staged_orders(session, data_dir)
    plan = physical_plan(
        find_duplicates_for_new_rows(
            staged_df, staged_df.filter("extracted_at > '2025-01-14'")
        )
    )
    operators = re.findall(
        r"Exchange hashpartitioning|BroadcastHashJoin|FileScan", plan
    )
    assert operators == ["Exchange hashpartitioning", "BroadcastHashJoin", "FileScan"]


def test_watermark_filter_is_pushed_down_to_scan(session, data_dir):
    plan = physical_plan(
        open_order_source(session, data_dir).read(datetime(2025, 4, 15))
    )
    assert "GreaterThan(updated_at,2025-04-15T00:00)" in plan


def test_report_scan_prunes_unused_columns(session, data_dir):
    read_schema = re.search(
        "ReadSchema: .*", physical_plan(QUERIES["top_products"](session, data_dir))
    )[0]
    assert "updated_at" in read_schema
    assert not re.search("created_at|order_date|run_id|total_amount", read_schema)
