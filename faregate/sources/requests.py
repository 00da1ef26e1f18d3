"""The raw API request log, parsed and validated per endpoint.

Each request carries a JSON body.  The body is parsed once into a string map,
so numbers and strings arrive as their text and every rule is a Column
expression; nothing leaves the JVM.  A request is valid when no field fails;
``errors`` lists the failing body keys, sorted, or just ``body`` when the
text is not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.text import normalize_email, trim_ws
from faregate.schemas import EMAIL_PATTERN, MONEY, PAYMENT_METHODS, PHONE_PATTERN, RECHARGE_MAX, RECHARGE_MIN

ENDPOINT_KINDS = {
    "POST /api/auth/signup": "signup",
    "POST /api/cards/register": "card_registration",
    "POST /api/cards/recharge": "recharge",
    "GET /api/stations/fares": "fare_quote",
    "POST /api/tickets/book": "booking",
}

REQUEST_COLUMNS = ("request_id", "ts", "kind", "user_id", "valid", "errors", "email_normalized")

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _kind(endpoint: Column) -> Column:
    expr = None
    for ep, kind in ENDPOINT_KINDS.items():
        expr = (F.when(endpoint == ep, F.lit(kind)) if expr is None
                else expr.when(endpoint == ep, F.lit(kind)))
    return expr


def _present(value: Column) -> Column:
    return value.isNotNull() & (F.length(trim_ws(value)) > 0)


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """All requests with their body fields parsed and the endpoint rules applied.

    Adds ``kind``, the parsed fields (``name``, ``email``, ``phone``,
    ``password_hash``, ``payment_method``, ``from_station_id``,
    ``to_station_id``, ``amount``, ``card_id``, ``card_given``), ``errors``,
    ``valid`` and ``email_normalized``.
    """
    # Parsed as the only item of a list and as the only field of an object: text after the body ends at most one of the two early.
    items = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<map<string,string>>")
    inside = F.from_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")), "v map<string,string>")
    body = F.when((F.size(items) == 1) & inside["v"].isNotNull(), F.element_at(items, 1))
    df = api_requests.select(
        "request_id", "ts", "endpoint", "user_id", "body",
        _kind(F.col("endpoint")).alias("kind"),
        body.alias("_m"),
    )
    m = F.col("_m")

    def field(key: str) -> Column:
        return m.getItem(key)

    def station(key: str) -> Column:
        text = trim_ws(field(key))
        as_long = F.when(text.rlike(r"^[0-9]{1,19}$"), text).cast("decimal(20,0)")
        return F.when((as_long >= 1) & (as_long <= F.lit(9223372036854775807).cast("decimal(20,0)")),
                      as_long.cast("long"))

    kind = F.col("kind")
    name = trim_ws(field("name"))
    email = trim_ws(field("email"))
    phone = trim_ws(field("phone"))
    method = field("paymentMethod")
    amount_text = trim_ws(field("amount"))
    from_id, to_id = station("fromStationId"), station("toStationId")

    df = df.select(
        "*",
        name.alias("name"), email.alias("email"), phone.alias("phone"),
        field("passwordHash").alias("password_hash"),
        method.alias("payment_method"),
        from_id.alias("from_station_id"), to_id.alias("to_station_id"),
        amount_text.alias("_a"),
    )
    amount_dec = F.when(F.col("_a").rlike(_NUMBER), F.expr("try_cast(_a as decimal(38,10))"))
    df = df.withColumn("_card", trim_ws(field("cardId")))
    card_text = F.col("_card")
    df = df.select(
        "*",
        amount_dec.alias("_amount"),
        _present(field("cardId")).alias("card_given"),
        F.when(card_text.rlike(r"^[0-9]{1,19}$"), F.expr("try_cast(_card as bigint)")).alias("card_id"),
    )

    is_signup = kind == "signup"
    needs_stations = kind.isin("fare_quote", "booking")
    needs_method = kind.isin("card_registration", "recharge", "booking")
    is_recharge = kind == "recharge"

    checks = [
        ("name", is_signup & ~(_present(field("name")) & F.length("name").between(2, 100))),
        ("email", is_signup & ~(_present(field("email")) & F.col("email").rlike(EMAIL_PATTERN))),
        ("phone", is_signup & ~(_present(field("phone")) & F.col("phone").rlike(PHONE_PATTERN))),
        ("passwordHash", is_signup & ~_present(field("passwordHash"))),
        ("fromStationId", needs_stations & F.col("from_station_id").isNull()),
        ("toStationId", needs_stations & F.col("to_station_id").isNull()),
        ("paymentMethod", needs_method & ~(_present(method) & method.isin(*PAYMENT_METHODS))),
        ("amount", is_recharge & ~(_present(field("amount")) & F.col("_amount").isNotNull()
                                   & F.col("_amount").between(F.lit(RECHARGE_MIN).cast("decimal(38,10)"),
                                                              F.lit(RECHARGE_MAX).cast("decimal(38,10)")))),
    ]
    field_errors = F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(cond, F.lit(key)) for key, cond in checks]))))
    errors = F.when(m.isNull(), F.array(F.lit("body"))).otherwise(field_errors)
    df = df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return df.select(
        "request_id", "ts", "endpoint", "body", "kind", "user_id", "valid", "errors",
        F.when(is_signup & F.col("valid"), normalize_email(field("email"))).alias("email_normalized"),
        "name", "email", "phone", "password_hash", "payment_method",
        "from_station_id", "to_station_id",
        F.when(is_recharge & F.col("valid"), F.col("_amount").cast(MONEY)).alias("amount"),
        "card_given", "card_id",
    )


def ingest_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request: kind, validity and failing fields (``ingest_api_requests``)."""
    return parse_requests(api_requests).select(*REQUEST_COLUMNS)


def write_requests(parsed: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid requests per kind (partitioned by kind); invalid ones with their errors apart."""
    parsed.filter("valid").write.mode("errorifexists").partitionBy("kind").parquet(valid_path)
    parsed.filter(~F.col("valid")).select(
        "request_id", "ts", "endpoint", "user_id", "body", "errors"
    ).write.mode("errorifexists").parquet(quarantine_path)
