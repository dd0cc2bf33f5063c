"""Resolve the postal codes in sales to city and state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import POSTAL_CODE_LENGTH, digits_only, is_postal_code
from tallymart.operators.joins import get_broadcast_limit, fits_broadcast, lookup
from tallymart.operators.ranking import add_row_numbers
from tallymart.runtime import materialize
from tallymart.schemas import quoted
from tallymart.sources.postal_service import PostalService, build_request_url

OK = "ok"
NOT_FOUND = "not_found"
INVALID = "invalid"
ERROR = "error"
DEFAULT_TIMEOUT_MS = 2000
DEFAULT_CONCURRENCY = 16

# City and state field names in the service's JSON response.
CITY_FIELD, STATE_FIELD = "localidade", "uf"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A packed code is a smallint quotient plus an int location ID. With fewer buckets, the quotient would overflow.
_PACKED_CODE_BYTES, _BUCKET_BYTES = 6, 128
_CODES_PER_BUCKET, _FEWEST_BUCKETS = 64, 3060


@dataclass(frozen=True)
class PostalLookup:
    """A postal service client with its timeout and concurrency settings."""

    service: PostalService
    timeout_ms: int = DEFAULT_TIMEOUT_MS
    max_concurrency: int = DEFAULT_CONCURRENCY

    def __post_init__(self) -> None:
        if self.timeout_ms < 1 or self.max_concurrency < 1:
            raise ValueError("timeout_ms and max_concurrency must be positive")

    def resolve(self, df: DataFrame) -> DataFrame:
        """Return ``city``, ``state`` and ``status`` for each distinct, non-null ``zip_code`` in ``df``.

        Sends one request per valid code and none for invalid codes. The requests are repeated every time the result
        is evaluated, so store or materialize it before use.
        """
        codes = materialize(df.select("zip_code").distinct())
        is_valid = is_postal_code("zip_code")
        responses = self.service.ask(
            codes.where(is_valid), self.timeout_ms, self.max_concurrency
        )
        invalid_codes = codes.where(~is_valid).withColumn("status", F.lit(INVALID))
        return parse_postal_responses(responses, self.timeout_ms).unionByName(
            invalid_codes, allowMissingColumns=True
        )


def parse_postal_responses(
    responses: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS
) -> DataFrame:
    """Parse the service's responses into ``zip_code``, ``city``, ``state`` and ``status``.

    A failed, timed-out or malformed response is an ``error``, and one with neither city nor state is ``not_found``.
    """
    is_success = (F.col("http_status") == 200) & (F.col("elapsed_ms") <= timeout_ms)
    parsed = responses.select(
        "zip_code",
        F.when(is_success, _parse_address_json(F.col("body"))).alias("address"),
    )
    city = F.col("address")[CITY_FIELD]
    state = F.col("address")[STATE_FIELD]
    status = (
        F.when(F.isnull("address"), ERROR)
        .when(city.isNull() & state.isNull(), NOT_FOUND)
        .otherwise(OK)
    )
    return parsed.select(
        "zip_code", city.alias("city"), state.alias("state"), status.alias("status")
    )


def enrich_with_addresses(
    df: DataFrame, addresses: DataFrame, *, pack: bool = False
) -> DataFrame:
    """Join ``city`` and ``state`` from stored lookup results on ``zip_code``. Unresolved codes get null.

    With ``pack``, a lookup table too large to broadcast is packed to about 8 bytes per code, and ``df`` is shuffled
    only if that is still too large. This is worthwhile when there are far more rows than codes.
    """
    resolved = addresses.where(F.col("status") == OK).select(
        "zip_code", "city", "state"
    )
    can_broadcast = fits_broadcast(resolved)
    if pack and not can_broadcast:
        num_codes, num_valid = resolved.agg(
            F.count("*"), F.count(_zip_code_as_int())
        ).first()
        # A bucket count ending in 1 avoids skew from the many codes with trailing zeros.
        num_buckets = (
            max(num_codes // _CODES_PER_BUCKET, _FEWEST_BUCKETS) // 10 * 10 + 1
        )
        packed_bytes = (
            num_codes * _PACKED_CODE_BYTES + min(num_codes, num_buckets) * _BUCKET_BYTES
        )
        if num_valid == num_codes and packed_bytes <= get_broadcast_limit(
            df.sparkSession
        ):
            return _join_packed_lookup(df, resolved, num_buckets)
    return lookup(df, resolved, ["zip_code"], small=can_broadcast)


def build_postal_requests(staged: DataFrame, url_template: str) -> DataFrame:
    """Build one request per valid postal code, with its counts of distinct raw spellings and sales."""
    return (
        staged.groupBy("zip_raw")
        .count()
        .groupBy(digits_only("zip_raw").alias("zip_code"))
        .agg(F.count("*").alias("spellings"), F.sum("count").alias("sale_count"))
        .where(is_postal_code("zip_code"))
        .select(
            "zip_code",
            build_request_url(F.col("zip_code"), url_template).alias("url"),
            "spellings",
            "sale_count",
        )
    )


def _zip_code_as_int() -> Column:
    return F.when(
        F.col("zip_code").rlike(rf"\A[0-9]{{{POSTAL_CODE_LENGTH}}}\z"),
        F.col("zip_code"),
    ).cast("int")


def _join_packed_lookup(
    df: DataFrame, resolved: DataFrame, num_buckets: int
) -> DataFrame:
    """Join addresses via a table keyed by ``code % num_buckets`` that holds arrays of quotients and location IDs."""

    def add_bucket_and_quotient(table: DataFrame) -> DataFrame:
        columns = {
            "_bucket": F.col("_code") % num_buckets,
            "_quotient": F.expr(f"smallint(_code DIV {num_buckets})"),
        }
        return (
            table.withColumn("_code", _zip_code_as_int())
            .withColumns(columns)
            .drop("_code")
        )

    location_columns = ["city", "state"]
    locations = add_row_numbers(
        resolved.select(*location_columns).distinct(), location_columns, "_place"
    )
    packed = materialize(
        lookup(
            add_bucket_and_quotient(resolved),
            locations,
            location_columns,
            null_safe=True,
        )
        .groupBy("_bucket")
        .agg(
            F.collect_list(
                F.struct("_quotient", F.col("_place").cast("int").alias("_place"))
            ).alias("codes")
        )
        .selectExpr(
            "_bucket", "codes._quotient AS _quotients", "codes._place AS _places"
        )
    )
    position = F.array_position("_quotients", F.col("_quotient")).cast("int")
    location_id = F.get("_places", position - 1).cast("bigint").alias("_place")
    with_location_id = lookup(
        add_bucket_and_quotient(df), packed, ["_bucket"], small=True
    ).select(*map(quoted, df.columns), location_id)
    return lookup(with_location_id, locations, ["_place"]).drop("_place")


def _parse_address_json(body: Column) -> Column:
    """Parse the address fields from ``body``, returning null unless it is exactly one well-formed JSON object.

    Spark's parser stops after the first value and ignores trailing content. No trailing content is valid both inside
    an object and inside an array, so the body is parsed in both wrappers.
    """
    address_schema = f"struct<{CITY_FIELD}: string, {STATE_FIELD}: string>"
    wrapped_body = F.concat(F.lit('{"body":'), body, F.lit("}"))
    parsed = F.from_json(
        wrapped_body, f"body {address_schema}, broken string", _STRICT_JSON_OPTIONS
    )
    array_length = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(parsed["broken"].isNull() & (array_length == 1), parsed["body"])
