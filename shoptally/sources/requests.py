"""The request log of the tills and back office.

Each row of ``pos_requests`` is one request: an arrival order ``seq``, the
till's clock ``ts``, the acting ``user_id``, a ``kind`` and a JSON ``body``.
Bodies are parsed once, on the JVM, into Spark's VARIANT type; their fields
are typed by kind. Rows that are equal in ``seq`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions import jsontypes as J
from shoptally.sources.tables import Tables

# Body fields per request kind and their JSON types: int (JSON integer),
# num (any JSON number), str, bool, cart (array of {sku: str, quantity: int}),
# items (array of {sale_item_id: int, quantity: int}), json (any value).
PRODUCT_FIELDS = {"name": "str", "description": "str", "base_price": "num", "category_id": "int",
                  "main_image": "str", "id": "int"}
VARIANT_FIELDS = {"product_id": "int", "size": "str", "color": "str", "sku": "str", "barcode": "str",
                  "variant_price": "num", "branch_id": "int", "id": "int"}
KINDS: dict[str, dict[str, str]] = {
    "checkout": {"branch_id": "int", "cart": "cart", "discount_id": "int", "payment_method": "str",
                 "amount_tendered": "num", "note": "str"},
    "return": {"sale_id": "int", "items": "items", "reason": "str", "refund_method": "str"},
    "receive": {"variant_id": "int", "branch_id": "int", "quantity": "int", "unit_cost": "num", "note": "str"},
    "adjust": {"variant_id": "int", "branch_id": "int", "new_qty": "int", "note": "str"},
    "transfer": {"variant_id": "int", "from_branch_id": "int", "to_branch_id": "int", "quantity": "int",
                 "note": "str"},
    "threshold": {"variant_id": "int", "branch_id": "int", "threshold": "int"},
    "hold": {"cart": "cart", "customer_note": "str", "discount_id": "int", "branch_id": "int"},
    "resume": {"held_id": "int"},
    "discard": {"held_id": "int"},
    "scan": {"barcode": "str", "branch_id": "int"},
    "search": {"q": "str", "branch_id": "int"},
    "product_create": PRODUCT_FIELDS,
    "product_update": PRODUCT_FIELDS,
    "product_delete": {"id": "int"},
    "variant_add": VARIANT_FIELDS,
    "variant_update": VARIANT_FIELDS,
    "variant_delete": {"id": "int"},
    "onboard": {**PRODUCT_FIELDS, **VARIANT_FIELDS, "quantity": "int", "unit_cost": "num", "note": "str"},
    "category_upsert": {"name": "str", "parent_id": "int", "size_chart_json": "json", "size_chart_image": "str",
                        "is_active": "bool", "id": "int"},
    "discount_upsert": {"name": "str", "type": "str", "value": "num", "min_amount": "num", "is_active": "bool",
                        "id": "int"},
    "branch_upsert": {"branch_name": "str", "address": "str", "phone": "str", "receipt_prefix": "str",
                      "is_active": "bool", "id": "int"},
    "staff_upsert": {"username": "str", "full_name": "str", "role_id": "int", "branch_id": "int",
                     "is_active": "bool", "id": "int"},
}

CART_LINE = {"sku": "str", "quantity": "int"}
RETURN_LINE = {"sale_item_id": "int", "quantity": "int"}

SQL_TYPES = {"int": "bigint", "num": "decimal(12,2)", "str": "string", "bool": "boolean",
             "cart": "array<struct<sku:string,quantity:bigint>>",
             "items": "array<struct<sale_item_id:bigint,quantity:bigint>>", "json": "string"}


def request_log(t: Tables, kinds: list[str] | None = None) -> DataFrame:
    """The log with repeated copies collapsed and each body parsed to ``v``.

    Filtering on ``kind`` happens before the de-duplication, so only the
    requested kinds are shuffled.
    """
    log = t.pos_requests
    if kinds is not None:
        log = log.filter(F.col("kind").isin(*kinds))
    return log.dropDuplicates(["seq"]).withColumn("v", J.parse(F.col("body")))


def request_stream(spark, pattern: str, kinds: list[str] | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The request log read as a stream, copies of a request included.

    Till clocks can be hours apart, so nothing is dropped by time here; readers
    recognise copies by their ``seq``.
    """
    from shoptally.sources.schemas import SCHEMAS
    reader = spark.readStream.schema(SCHEMAS["pos_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.parquet(pattern)
    if kinds is not None:
        log = log.filter(F.col("kind").isin(*kinds))
    return log.withColumn("v", J.parse(F.col("body")))


def outer_types_ok(kind: str) -> Column:
    """True when the body's own fields have their JSON types, whatever its lines hold.

    For requests typed by :func:`typed_requests` with ``with_kinds``.
    """
    ok = F.lit(True)
    for name, code in KINDS[kind].items():
        if code != "json":
            ok = ok & J.type_ok(F.col(f"k_{name}"), "array" if code in ("cart", "items") else code)
    return F.coalesce(ok, F.lit(True))


def _elements_ok(arr: Column, fields: dict[str, str]) -> Column:
    def ok(e):
        cond = F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))
        for name, code in fields.items():
            cond = cond & J.type_ok(F.schema_of_variant(F.variant_get(e, f"$.{name}", "variant")), code)
        return cond
    return F.coalesce(F.forall(arr, ok), F.lit(True))


def fields_ok(v: Column, kind: str) -> Column:
    """True when every present, non-null field of a ``kind`` body has its JSON type."""
    cond = F.lit(True)
    for name, code in KINDS[kind].items():
        k = J.kind_of(v, name)
        if code in ("cart", "items"):
            line = CART_LINE if code == "cart" else RETURN_LINE
            cond = cond & J.type_ok(k, "array") & _elements_ok(J.get_array(v, name), line)
        elif code == "json":
            continue
        else:
            cond = cond & J.type_ok(k, code)
    return cond


def ingest_status(log: DataFrame) -> DataFrame:
    """status 'ok' or 'reject' per request; reason unknown_kind, malformed
    (not one JSON object) or bad_type (a field of the wrong JSON type)."""
    typed_ok = F.lit(None).cast("boolean")
    for kind in KINDS:
        typed_ok = F.when(F.col("kind") == F.lit(kind), fields_ok(F.col("v"), kind)).otherwise(typed_ok)
    reason = (F.when(~F.col("kind").isin(*KINDS), F.lit("unknown_kind"))
              .when(~J.is_object(F.col("v")), F.lit("malformed"))
              .when(~typed_ok, F.lit("bad_type")))
    return (log.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("reject"))))


def _typed_value(f: Column, k: Column, code: str) -> Column:
    """The typed value of one extracted field ``f`` (a VARIANT) whose JSON type is ``k``."""
    if code == "int":
        return F.when(J.is_integer_type(k), F.try_variant_get(f, "$", "bigint"))
    if code == "num":
        return F.when(J.is_number_type(k), F.try_variant_get(f, "$", "decimal(12,2)"))
    if code == "str":
        return F.when(k == "STRING", F.try_variant_get(f, "$", "string"))
    if code == "bool":
        return F.when(k == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
    if code == "json":
        return F.when(k == "STRING", F.try_variant_get(f, "$", "string")).when(k.isNotNull() & (k != "VOID"),
                                                                                F.to_json(f))
    if code in ("cart", "items"):
        return F.when(k.startswith("ARRAY<"), F.try_variant_get(f, "$", SQL_TYPES[code]))
    raise ValueError(code)


def typed_requests(log: DataFrame, kind: str, with_kinds: bool = False) -> DataFrame:
    """Requests of one kind with the body's fields as typed columns (prefixed ``b_``).

    ``is_object`` tells whether the body was one JSON object and ``types_ok``
    whether all its fields had their declared JSON types; ``has_x`` whether
    field x is present and not null, and, with ``with_kinds``, ``k_x`` its
    JSON type. The fields are pulled out of the body
    once, as a struct of VARIANTs, and each field's JSON type is computed
    once in its own projection.
    """
    fields = KINDS[kind]
    struct_type = "struct<" + ",".join(f"`{n}`:variant" for n in fields) + ">"
    base = (log.filter(F.col("kind") == F.lit(kind))
            .withColumn("is_object", J.is_object(F.col("v")))
            .withColumn("_f", F.when(F.col("is_object"), F.try_variant_get(F.col("v"), "$", struct_type))))
    kinds = base.select("*", *[F.schema_of_variant(F.col("_f")[n]).alias(f"_k_{n}") for n in fields])
    checks = F.lit(True)
    for n, code in fields.items():
        k = F.col(f"_k_{n}")
        if code in ("cart", "items"):
            line = CART_LINE if code == "cart" else RETURN_LINE
            checks = checks & J.type_ok(k, "array") & F.when(k.startswith("ARRAY<"), _elements_ok(
                F.try_variant_get(F.col("_f")[n], "$", "array<variant>"), line)).otherwise(F.lit(True))
        elif code != "json":
            checks = checks & J.type_ok(k, code)
    return kinds.select(
        "seq", "ts", "user_id", "kind", "body", "v", "is_object",
        F.coalesce(checks, F.lit(True)).alias("types_ok"),
        *[_typed_value(F.col("_f")[n], F.col(f"_k_{n}"), code).alias(f"b_{n}") for n, code in fields.items()],
        *[(F.col(f"_k_{n}").isNotNull() & (F.col(f"_k_{n}") != "VOID")).alias(f"has_{n}") for n in fields],
        *([F.col(f"_k_{n}").alias(f"k_{n}") for n in fields] if with_kinds else []))


def ingest_requests(t: Tables) -> DataFrame:
    """One row per request: seq, kind, ts, user_id, status and reject reason."""
    return ingest_status(request_log(t)).select("seq", "kind", "ts", "user_id", "status", "reason")


def write_ingested(t: Tables, out: str) -> dict[str, str]:
    """Write typed requests per kind and the rejects with their raw bodies.

    Output folders are ``{out}/typed/{kind}`` and ``{out}/rejects``; a rerun
    over the same log writes the same rows. The checked log is written once
    and every output reads from that copy, so the log is parsed a single time.
    """
    checked = ingest_status(request_log(t))
    staged = f"{out}/_checked"
    # Staged once, partitioned by kind, so each kind's typing reads only its own rows.
    checked.drop("v").write.mode("overwrite").partitionBy("status", "kind").parquet(staged)
    spark = t.spark
    base = spark.read.parquet(staged)
    paths = {}
    (base.filter(F.col("status") == "reject").select("seq", "kind", "ts", "user_id", "body", "reason")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    paths["rejects"] = f"{out}/rejects"
    for kind in KINDS:
        path = f"{out}/typed/{kind}"
        rows = (base.filter((F.col("status") == "ok") & (F.col("kind") == kind))
                .withColumn("v", J.parse(F.col("body"))))
        (typed_requests(rows, kind).drop("v", "body", "is_object", "types_ok")
         .write.mode("overwrite").parquet(path))
        paths[kind] = path
    return paths
