"""Holder table queries and the adults job over ``holders`` and ``holder_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import holders as H
from ledgerflow.plans.common import keep
from ledgerflow.sinks import print_lines
from ledgerflow.sources.tables import read_table

HOLDER_ID = 12


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.conform_holders(read_table(spark, tables_dir, "holders"))


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.conform_orders(read_table(spark, tables_dir, "holder_orders"))


def _row_text(df: DataFrame):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])


def _printed(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    kept = keep(spark, df, job)
    print_lines(kept, _row_text(kept))
    return kept


def conform_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _people(spark, tables_dir)


def conform_holder_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir)


def holder_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _printed(spark, H.select_people(_people(spark, tables_dir)), "holder_select")


def _person(spark: SparkSession, tables_dir: str, person_id: int) -> DataFrame:
    # The id predicate is also placed on the raw column, where the parquet scan can use
    # it to skip row groups; a predicate on the cast ID column cannot be pushed down.
    raw = read_table(spark, tables_dir, "holders").where(F.col("holder_id") == F.lit(person_id))
    return H.person_by_id(H.select_people(H.conform_holders(raw)), person_id)


def holder_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _printed(spark, _person(spark, tables_dir, HOLDER_ID), "holder_by_id")


def holder_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder records of one person merged, with that person's number of orders."""
    return H.merge_people(read_table(spark, tables_dir, "holders"), read_table(spark, tables_dir, "holder_orders"))


def holder_order_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _printed(spark, H.join_orders(_people(spark, tables_dir), _orders(spark, tables_dir)),
                    "holder_order_join")


def holder_table_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three table queries of the batch job, each printed; returns their rows tagged
    by ``query`` (``select``, ``by_id``, ``join``) with ``COLOR`` null outside the join."""
    people = _people(spark, tables_dir)
    selected = H.select_people(people).withColumn("COLOR", F.lit(None).cast("string"))
    by_id = _person(spark, tables_dir, HOLDER_ID).withColumn("COLOR", F.lit(None).cast("string"))
    joined = H.join_orders(people, _orders(spark, tables_dir))
    tagged = (selected.withColumn("query", F.lit("select"))
              .unionByName(by_id.withColumn("query", F.lit("by_id")))
              .unionByName(joined.withColumn("query", F.lit("join"))))
    kept = keep(spark, tagged.select("query", "ID", "NAME", "DOB", "COLOR"), "holder_table_queries")
    print_lines(kept, _row_text(kept))
    return kept


def adult_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders aged 18 or more, each printed as ``name: age N``."""
    kept = keep(spark, H.adults(read_table(spark, tables_dir, "holders")), "adult_holders")
    print_lines(kept, "line")
    return kept


# Reference SQL (DuckDB).
PEOPLE_SQL = "SELECT holder_id::INTEGER AS ID, name AS NAME, strftime(dob, '%Y-%m-%d') AS DOB FROM holders"
ORDERS_SQL = "SELECT order_id::INTEGER AS ORDER_ID, prod AS PROD, color AS COLOR FROM holder_orders"
PERSON_12_SQL = f"SELECT * FROM ({PEOPLE_SQL}) WHERE ID = 12"
PEOPLE_WITH_ORDERS_SQL = (f"SELECT p.ID, p.NAME, p.DOB, o.COLOR FROM ({PEOPLE_SQL}) p "
                          f"JOIN ({ORDERS_SQL}) o ON p.ID = o.ORDER_ID")
TABLE_QUERIES_SQL = (f"SELECT 'select' AS query, ID, NAME, DOB, NULL::VARCHAR AS COLOR FROM ({PEOPLE_SQL}) "
                     f"UNION ALL SELECT 'by_id', ID, NAME, DOB, NULL::VARCHAR FROM ({PERSON_12_SQL}) "
                     f"UNION ALL SELECT 'join', ID, NAME, DOB, COLOR FROM ({PEOPLE_WITH_ORDERS_SQL})")
ADULTS_SQL = ("SELECT holder_id, name, age, name || ': age ' || age::VARCHAR AS line "
              "FROM holders WHERE age >= 18")

MERGED_HOLDERS_SQL = r"""
WITH keyed AS (
  SELECT *, nullif(trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')), '') AS plain FROM holders
), persons AS (
  SELECT min(holder_id) AS holder_id, list_sort(list(holder_id)) AS merged_ids
  FROM keyed GROUP BY plain, dob, CASE WHEN plain IS NULL OR dob IS NULL THEN holder_id END
), counted AS (
  SELECT p.holder_id, count(o.order_id) AS n_orders
  FROM (SELECT holder_id, unnest(merged_ids) AS id FROM persons) p LEFT JOIN holder_orders o ON o.order_id = p.id
  GROUP BY ALL
)
SELECT holder_id, name, dob, merged_ids, n_orders FROM persons JOIN counted USING (holder_id) JOIN holders USING (holder_id)
"""
