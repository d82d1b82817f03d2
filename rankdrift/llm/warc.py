"""Resolve WARC revisit records with the "server not modified" profile to full responses.

When a server returns 304, a crawler stores the headers but no payload. The page is reconstructed
from the latest earlier full response for the same URL, provided that the validators match, with
its headers updated from the 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    get,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from rankdrift.functions import let_bind
from rankdrift.functions.times import time_bucket
from rankdrift.llm.frames import packed, store, unpack_rows

# A 304 never updates hop-by-hop headers or headers that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "mismatch"
UNVALIDATED = "unvalidated"

# Each URL's events are sorted in time buckets of this length to spread hot URLs across tasks.
SLOT_SECONDS = 3_600
# Payloads use far more disk in a shuffle than in a table, so they are joined in several passes.
PAYLOAD_PASSES = 4

# Payloads are large and mostly unique, so dictionary encoding would only add overhead.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = (
    r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]+)([^#>]*)"
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary WARC ``record`` into the columns that :func:`resolve_revisits` expects.

    Adds ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and
    ``payload_digest``, plus the embedded HTTP response's ``status``, ``headers`` (lowercased
    ``name`` with its ``value``, in order) and ``payload``. Missing or malformed fields are null,
    as are truncated payloads. Payload bytes are left unchanged.
    """
    header_bytes = substring_index(col("record").cast("string"), _BLANK_LINE, 2).cast(
        "binary"
    )
    # Latin-1 maps bytes to characters one to one, so character offsets equal byte offsets.
    header_blocks = split(decode(header_bytes, "ISO-8859-1"), _BLANK_LINE)
    warc_header = get("heads", 0)
    http_header = get("heads", 1)

    def get_field(name: str) -> Column:
        value = regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
        utf8 = make_valid_utf8(encode(trim(value), "ISO-8859-1").cast("string"))
        return nullif(utf8, lit(""))

    status = regexp_extract(http_header, r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    lines = split(regexp_replace(http_header, r"\r\n[ \t]+", " "), "\r\n")
    headers = transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )
    http_header_size = length(http_header) + len(_BLANK_LINE)
    payload_offset = length(warc_header) + len(_BLANK_LINE) + http_header_size
    size = get_field("Content-Length").try_cast("int").cast("long") - http_header_size
    is_complete = size.between(0, length("row.record") - payload_offset)
    has_payload = (
        status.isNotNull() & is_complete & get_field("WARC-Truncated").isNull()
    )
    return unpack_rows(
        # The generator blocks predicate pushdown, so each record is split once, not per filter.
        packed(records, heads=explode(array(header_blocks))),
        record_id=get_field("WARC-Record-ID"),
        warc_type=lower(get_field("WARC-Type")),
        target_uri=get_field("WARC-Target-URI"),
        warc_date=get_field("WARC-Date").try_cast("timestamp"),
        profile=get_field("WARC-Profile"),
        payload_digest=get_field("WARC-Payload-Digest"),
        status=status,
        headers=when(status.isNotNull(), headers),
        payload=when(
            has_payload, substr("row.record", payload_offset + 1, size.cast("int"))
        ),
    )


def canonical_url(url: Column) -> Column:
    """Lowercase the scheme and host, and strip user info, default port and fragment.

    Returns null if the input is not a URL.
    """
    scheme, authority, rest = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    origin = lower(concat(scheme, lit("://"), authority))
    origin = regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2")
    path = regexp_replace(trim(rest), "^(?!/)", "/")
    return when(scheme != "", concat(origin, path))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Reconstruct the full response for each not-modified revisit in the parsed ``records``.

    A revisit's original is the latest response with status 200, a payload, an id, the same
    ``canonical_url`` and a strictly earlier date; ties go to the greatest id. It is identified by
    ``original_id`` and ``original_date``. ``outcome`` is

    - ``resolved`` if neither side has validators or they match: the ETags if the revisit has one
      (a weak ETag also matches a strong one), otherwise the Last-Modified dates. ``status``,
      ``payload`` and ``headers`` then come from the original, with the revisit's headers merged
      in, except for hop-by-hop and payload headers;
    - ``mismatch`` if the validators differ, or if both sides have payload digests that differ;
    - ``unvalidated`` if only the original has validators;
    - ``no_original`` if there is no original, or the revisit has no valid URL or date.

    Unresolved revisits keep their status and headers and have a null payload. Duplicate revisits
    are preserved, and duplicate responses count once. An empty payload is not treated as missing.
    """
    warc_type = col("warc_type")
    is_revisit = (warc_type == "revisit") & col("profile").rlike(
        "/server-not-modified>?$"
    )
    is_full_response = (warc_type == "response") & (col("status") == 200)
    # Scan the records once, keeping all columns only for revisits. A row id separates duplicates.
    row_id = monotonically_increasing_id().alias("serial")
    key = struct(col("warc_date").alias("date"), col("record_id").alias("id"), row_id)
    response = struct(key.alias("key"), "headers", "payload_digest", "payload")
    candidates = store(
        records.filter(warc_type.isin("revisit", "response")).select(
            canonical_url(col("target_uri")).alias("url"),
            when(is_full_response, response).alias("response"),
            when(is_revisit, struct("*")).alias("row"),
        ),
        **_PARQUET_WRITE_OPTIONS,
    )
    revisits = candidates.filter(isnotnull("row.warc_type")).select(
        "row", "url", col("row.warc_date").alias("date")
    )
    responses = candidates.select("url", "response.*").filter(
        isnotnull("payload") & isnotnull("key.id")
    )
    latest = _asof_join_responses(
        revisits.select("url", "date"), responses.select("url", "key")
    )

    def resolve_bucket(bucket: int) -> DataFrame:
        in_bucket = pmod(xxhash64("url"), PAYLOAD_PASSES) == bucket
        matched = revisits.filter(in_bucket).join(
            latest.filter(in_bucket), ["url", "date"], "left"
        )
        return _revisits_to_responses(
            matched.join(responses.filter(in_bucket).drop("url"), "key", "left")
        )

    first, *rest = map(resolve_bucket, range(PAYLOAD_PASSES))
    return reduce(
        DataFrame.union, (store(df, **_PARQUET_WRITE_OPTIONS) for df in rest), first
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name."""
    return get(_values(headers, name), 0)


def _revisits_to_responses(joined: DataFrame) -> DataFrame:
    """Unpack each revisit's ``row`` and fill in the response fields from its joined original."""
    incoming = coalesce("row.headers", array())
    stored = coalesce("headers", array())
    is_resolved = col("outcome") == RESOLVED
    return unpack_rows(
        joined.withColumn("outcome", _resolution_status(incoming, stored)),
        canonical_url=col("url"),
        outcome=col("outcome"),
        original_id=col("key.id"),
        original_date=col("key.date"),
        status=when(is_resolved, 200).otherwise(col("row.status")),
        headers=when(is_resolved, _merge_headers(stored, incoming)).otherwise(
            col("row.headers")
        ),
        payload=when(is_resolved, col("payload")),
    )


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _asof_join_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each distinct ``url`` and ``date`` to the greatest ``key`` with an earlier date.

    Rows are first aggregated to one per URL and timestamp. One window then looks back within a
    time bucket, and another, over one row per bucket, forward-fills the latest response into
    later buckets.
    """
    events = revisits.withColumn("asked", lit(True)).unionByName(
        responses.withColumn("date", col("key.date")), allowMissingColumns=True
    )
    timeline = store(
        events.dropna(subset=["url", "date"])
        .groupBy("url", "date")
        .agg(F.max("key").alias("key"), F.max("asked").alias("asked"))
        .withColumn("slot", time_bucket("date", SLOT_SECONDS))
    )

    def max_preceding_key(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("key").over(window)

    buckets = timeline.groupBy("url", "slot").agg(F.max("key").alias("key"))
    prior_keys = buckets.select(
        "url", "slot", max_preceding_key("slot", "url").alias("carried")
    )
    return store(
        timeline.withColumn("key", max_preceding_key("date", "url", "slot"))
        .filter("asked")
        .join(prior_keys, ["url", "slot"])
        .select("url", "date", coalesce("key", "carried").alias("key"))
    )


def _resolution_status(incoming: Column, stored: Column) -> Column:
    etag = header_value(incoming, "etag")
    stored_etag = header_value(stored, "etag")
    date = header_value(incoming, "last-modified")
    stored_date = header_value(stored, "last-modified")
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return (
        when(isnull("key"), NO_ORIGINAL)
        .when(col("row.payload_digest") != col("payload_digest"), MISMATCH)
        .when(etag.isNotNull(), when(etags_match, RESOLVED).otherwise(MISMATCH))
        .when(date.isNotNull(), when(date == stored_date, RESOLVED).otherwise(MISMATCH))
        .when(stored_etag.isNull() & stored_date.isNull(), RESOLVED)
        .otherwise(UNVALIDATED)
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the revisit's headers into ``stored`` by name, except hop-by-hop and payload ones."""
    connection_options = split(
        lower(array_join(_values(incoming, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = concat(
        lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(headers, lambda header: ~array_contains(names, header["name"]))

    allowed = let_bind(excluded_names, lambda names: drop_headers(incoming, names))
    return let_bind(
        allowed, lambda updates: concat(drop_headers(stored, updates["name"]), updates)
    )
