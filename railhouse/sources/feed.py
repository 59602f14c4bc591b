"""Raw feed pages: parsing, validation, schema drift and JSON round trips.

A page is the JSON text the feed service returned for (part of) a day: one
array of run records, on one line or pretty-printed. A page is good when its
body is exactly one complete JSON array of objects and every declared field,
however deeply nested, is absent, null or of its declared type; bad pages are
quarantined whole with a reason. Everything happens inside the page's own row
with ``from_json``, so checking and parsing move no data between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railhouse.plans.bronze import route_key
from railhouse.schema import RUN_FIELDS, RUN_FLAT_FIELDS, RUN_SCHEMA
from railhouse.sources.lake import Lake
from railhouse.sources.tables import read_table

CORRUPT = "_corrupt_record"

# Standard JSON only: Spark also reads single quotes and NaN unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Schema a caller may use instead of the declared one (fields outside it are
# dropped, missing ones are NULL).
CUSTOM_SCHEMA = T.StructType(
    [
        T.StructField("trainNumber", T.LongType()),
        T.StructField("departureDate", T.StringType()),
        T.StructField("trainCategory", T.StringType()),
        T.StructField("deprecated", T.BooleanType()),
        T.StructField("trainJunction", T.StructType([T.StructField("id", T.IntegerType())])),
    ]
)


def _only_value(body: F.Column, value_type: str) -> F.Column:
    """The body read as ``value_type``, or NULL unless it is one JSON array of that type and nothing else.

    ``from_json`` stops reading after the first complete value. The body is
    therefore read as the first of two array elements, the second being a hash
    of the body: text after the body's array would come before that hash.
    """
    mark = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',[{"end":"'), mark, F.lit('"}]]')), f"array<{value_type}>", STRICT)
    end = F.get(F.get(pair, F.lit(1)), F.lit(0))
    end_mark = end["end"] if "map" in value_type else F.try_variant_get(end, "$.end", "string")
    return F.when((F.size(pair) == 2) & (end_mark == mark), F.get(pair, F.lit(0)))


def _records(body: F.Column) -> F.Column:
    """The objects of a body as maps of their top-level fields; NULL unless it is one array of objects."""
    objects = _only_value(body, "array<map<string,string>>")
    return F.when(~F.exists(objects, lambda record: record.isNull()), objects)


def _text_as_variant(declared: T.DataType) -> T.DataType:
    """The declared type with text fields as variants, which remember what kind of value they were."""
    if isinstance(declared, T.StructType):
        return T.StructType([T.StructField(f.name, _text_as_variant(f.dataType)) for f in declared.fields])
    if isinstance(declared, T.ArrayType):
        return T.ArrayType(_text_as_variant(declared.elementType))
    return T.VariantType() if isinstance(declared, T.StringType) else declared


def _holds_other_than_text(value: F.Column, declared: T.DataType) -> F.Column:
    """Whether any declared text field inside ``value`` holds a number, boolean, object or array."""
    if isinstance(declared, T.StructType):
        found = F.lit(False)
        for field in declared.fields:
            found = found | _holds_other_than_text(value[field.name], field.dataType)
        return found
    if isinstance(declared, T.ArrayType):
        return F.coalesce(F.exists(value, lambda x: _holds_other_than_text(x, declared.elementType)), F.lit(False))
    if isinstance(declared, T.StringType):
        return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))
    return F.lit(False)


def classify_pages(pages: DataFrame, schema: T.StructType = RUN_SCHEMA) -> DataFrame:
    """Every page with ``reason``: NULL when good, else ``malformed`` or ``type``."""
    records = T.ArrayType(schema)
    checked_schema = T.StructType([T.StructField("records", _text_as_variant(records)), T.StructField(CORRUPT, T.StringType())])
    checked = F.from_json(
        F.concat(F.lit('{"records":'), "body", F.lit("}")), checked_schema, {**STRICT, "columnNameOfCorruptRecord": CORRUPT}
    )
    reason = F.when(_records(F.col("body")).isNull(), F.lit("malformed")).when(
        checked[CORRUPT].isNotNull() | _holds_other_than_text(checked["records"], records), F.lit("type")
    )
    return pages.withColumn("reason", reason)


def parse_pages(pages: DataFrame, schema: T.StructType = RUN_SCHEMA) -> DataFrame:
    """One row per element of every good page: page_id, element (from 1) and the schema's fields."""
    good = classify_pages(pages, schema).filter(F.col("reason").isNull())
    records = good.select("page_id", F.posexplode(F.from_json("body", T.ArrayType(schema))).alias("_pos", "r"))
    return records.select("page_id", (F.col("_pos") + 1).cast("int").alias("element"), "r.*")


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Bad pages with their reason."""
    return classify_pages(pages).filter(F.col("reason").isNotNull()).select("page_id", "path", "feed_date", "reason")


def schema_drift_fields(pages: DataFrame) -> DataFrame:
    """Top-level record fields the declared schema does not know, with record and page counts.

    Every body that is a JSON array counts, whatever else is wrong with it;
    its elements that are not objects are passed over.
    """
    body = F.col("body")
    objects = F.filter(
        _only_value(body, "array<variant>"), lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))
    )
    names = F.coalesce(
        F.transform(_records(body), F.map_keys),
        F.transform(objects, lambda x: F.map_keys(F.variant_get(x, "$", "map<string,variant>"))),
    )
    unknown = F.transform(names, lambda x: F.array_except(x, F.array(*[F.lit(f) for f in RUN_FIELDS])))
    per_page = pages.select("page_id", F.explode(F.flatten(unknown)).alias("field")).groupBy("page_id", "field").count()
    return per_page.groupBy("field").agg(F.sum("count").alias("records"), F.count(F.lit(1)).alias("pages"))


def runs_to_json_lines(bronze: DataFrame) -> DataFrame:
    """Each bronze run as one line of JSON holding its thirteen feed fields."""
    return bronze.select("route_sk", F.to_json(F.struct(*RUN_FIELDS)).alias("json"))


def read_nested_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs parsed from every good feed page under the declared schema, with page lineage."""
    parsed = parse_pages(read_table(spark, source_dir, "feed_pages"))
    return parsed.select("page_id", "element", *RUN_FLAT_FIELDS)


def read_custom_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed pages parsed with a caller-given schema instead of the declared one."""
    return parse_pages(read_table(spark, source_dir, "feed_pages"), CUSTOM_SCHEMA)


def unparsable_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unparsable_pages(read_table(spark, source_dir, "feed_pages"))


def schema_drift_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_drift_fields(read_table(spark, source_dir, "feed_pages"))


def ingest_feed_pages(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Load good pages into the feed bronze table and quarantine bad pages whole."""
    lake.replace_table("staging", "quarantined_pages", unparsable_pages(pages))
    bronze = parse_pages(pages).select(route_key().alias("route_sk"), *RUN_FIELDS, "page_id", "element")
    return lake.replace_table("bronze", "feed_runs", bronze)


def ingest_feed_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.for_source(spark, source_dir)
    bronze = ingest_feed_pages(spark, read_table(spark, source_dir, "feed_pages"), lake)
    return bronze.select("route_sk", *RUN_FLAT_FIELDS)


def runs_to_json_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from railhouse.plans.bronze import bronze_runs
    from railhouse.sources.tables import train_runs

    return runs_to_json_lines(bronze_runs(train_runs(spark, source_dir)))
