"""Tables kept by day, of which single days can be corrected.

A day is a folder ``tick_date=<day>/version=<id>``, and the newest finished
version of a day is its content.  New rows are added to that version.  Only a
day that loses rows is written anew, as another version, so a correction costs
one day and the rest of the table is left alone.  A version counts once it has
its marker: readers never see one that was cut short.  Nothing is deleted;
versions that newer ones replace can be removed while no job reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.sources.files import create_file, find, path_exists

MARKER = "_COMMITTED"
KEPT_BY_DAY = "_KEPT_BY_DAY"
#: A day's new rows are written to so many files at most.
FILES_PER_DAY = 16


def is_kept_by_day(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a table that :func:`settle` writes."""
    return path_exists(spark, f"{path}/{KEPT_BY_DAY}")


def versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest finished version of every day."""
    found: dict[str, str] = {}
    for marker in sorted(find(spark, f"{path}/tick_date=*/version=*/{MARKER}")):
        day, version = (part.split("=", 1)[1] for part in marker.split("/")[-3:-1])
        found[day] = max(version, found.get(day, ""))
    return found


def read_days(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows that stand, as a table with ``schema``."""
    paths = [f"{path}/tick_date={day}/version={version}" for day, version in versions(spark, path).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).drop("version")


def settle(spark: SparkSession, path: str, schema, version: str, judged: DataFrame, wanted: DataFrame, same: list[str]) -> None:
    """Make the table hold exactly the ``wanted`` rows among the keys (tick_date, ts, pair) of ``judged``.

    Rows with other keys stay as they are.  ``same`` lists the columns in which
    a stored row must equal the wanted one to stand.  Doing it again changes
    nothing, so a step that failed half-way can be repeated.  ``version`` must
    be new and sort after all earlier ones.
    """
    if not is_kept_by_day(spark, path):
        create_file(spark, f"{path}/{KEPT_BY_DAY}")
    keys = ["tick_date", "ts", "pair"]
    current = versions(spark, path)
    days = [str(row.tick_date) for row in judged.select("tick_date").distinct().collect()]
    rows, corrected = wanted.select(*schema.names), set()
    if not current.keys().isdisjoint(days):
        stored = read_days(spark, path, schema).where(F.col("tick_date").cast("string").isin(days))
        gone = stored.join(judged.select(*keys), keys, "left_semi").join(wanted, same, "left_anti").select(*keys)
        corrected = {str(row.tick_date) for row in gone.select("tick_date").distinct().collect()}
        rows = wanted.join(stored, same, "left_anti").select(*schema.names)
        if corrected:
            staying = stored.where(F.col("tick_date").cast("string").isin(sorted(corrected)))
            staying = staying.join(gone, keys, "left_anti").select(*schema.names)
            rows = rows.union(staying)
    renewed = {day for day in days if day in corrected or day not in current}
    appended = [(day, current[day]) for day in days if day not in renewed]
    place = F.lit(version)
    if appended:
        held = F.create_map(*(F.lit(value) for pair in appended for value in pair))
        place = F.coalesce(F.try_element_at(held, F.col("tick_date").cast("string")), place)
    rows.withColumn("version", place).repartition("tick_date", F.pmod(F.xxhash64("pair"), F.lit(FILES_PER_DAY))).sortWithinPartitions(
        "tick_date", "pair", "ts"
    ).write.mode("append").partitionBy("tick_date", "version").parquet(path)
    for day in renewed:
        create_file(spark, f"{path}/tick_date={day}/version={version}/{MARKER}")
