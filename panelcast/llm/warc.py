"""Web archives: one WARC record per page, read back by a verified record chain.

The version line that opens a record can also stand inside a payload.  Every
piece of an archive that follows such a line is therefore only a candidate: its
header gives the place where the next record must begin.  Pointer jumping from
the start of each file along these links, doubling the reach each round, keeps
the candidates that the chain touches and rejects the others.

Archives are written and read with Spark's text source, records set apart by
its line separator, so they may lie in any store and be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: 40 bits at a time from hexadecimal to eight digits of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    revisit_bytes: int = 0, date: str = UNKNOWN_DATE, compression: str = "gzip",
) -> None:
    """Write a record per row of ``pages``.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it; all smaller
    payloads are responses.  A null payload counts as empty, a null id as the
    last, a null address is left out.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")}
    )
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = (F.col("size") >= revisit_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("size").cast("string")),
        line("WARC-Refers-To", F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("Content-Type", F.lit("text/html")), line("Content-Length", F.when(revisits, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"), F.when(revisits, "").otherwise(F.col("payload")),
    )
    rows.join(first, "digest").select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", compression).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each version line, with the byte offset of that line in its file."""
    read = spark.read.option("lineSep", VERSION).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), (F.octet_length("value") + len(VERSION)).cast("long").alias("size"),
    )
    return read


def _offsets(pieces: DataFrame) -> DataFrame:
    """Add ``start``: the bytes before the piece's version line. A file's pieces are narrow rows here."""
    before = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)) - len(VERSION))


def _field(name: str, value: str) -> Column:
    found = F.regexp_extract("header", rf"(?im)^{name}: *{value}", 1)
    return F.when(found != "", found)


def reachable(links: DataFrame) -> DataFrame:
    """(file, start) of the records on the chain from the start of each file.

    ``links`` holds (file, start, next).  Each round adds what one jump reaches
    and doubles the jumps, so a file of n records takes log2(n) rounds.
    """
    jumps = links.select("file", "start", "next")
    found = stored(jumps.where("start = 0").select("file", "start"), "reached")
    count = found.count()
    while True:
        further = found.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        found = stored(found.unionByName(further.join(links, ["file", "start"], "left_semi")).distinct(), "reached")
        grown = found.count()
        if grown == count:
            return found
        count = grown
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, url, payload_bytes, payload_digest, intact) per record.

    Size and digest are measured on responses and taken from the header on
    revisits; ``intact`` says whether a measured digest equals the header's.
    Text outside the chain is passed over.
    """
    pieces = _pieces(spark, path)
    header = F.substring_index("value", RECORD_END, 1)
    parsed = pieces.withColumn("header", header).withColumns({
        "length": _field("Content-Length", r"(\d+)").cast("long"), "head": F.octet_length("header") + len(RECORD_END),
        "record_type": _field("WARC-Type", r"([\w-]+)"), "record_id": _field("WARC-Record-ID", r"<urn:page:([^>\r\n]*)>"),
        "refers_to": _field("WARC-Refers-To", r"<urn:page:([^>\r\n]*)>"), "url": _field("WARC-Target-URI", r"([^\r\n]*)"),
        "told_digest": _field("WARC-Payload-Digest", r"sha1:(\w+)"), "told_bytes": _field("WARC-Payload-Length", r"(\d+)").cast("long"),
    })
    payload = F.expr("substring(cast(value AS binary), head + 1, CAST(length AS int))")
    whole = F.col("length") <= F.octet_length("value") - F.col("head")
    narrow = parsed.withColumn("digest", F.when(whole, base32_sha1(payload))).drop("value", "header")
    candidates = stored(_offsets(narrow), "record-candidates")
    links = candidates.where("length IS NOT NULL").withColumn("next", F.col("start") + len(VERSION) + F.col("head") + F.col("length") + len(RECORD_END))
    records = links.join(reachable(links), ["file", "start"])

    # Payloads that hold a version line are put together again from their pieces.
    broken = records.where("digest IS NULL").select("file", F.col("start").alias("owner"), "next", "head", "length")
    parts = candidates.select("file", "start", "block", "place").join(broken, "file").where("start >= owner AND start < next")
    joined = (
        pieces.join(parts.select("file", "block", "place", "owner", "start", "head", "length"), ["file", "block", "place"])
        .groupBy("file", "owner", "head", "length").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
        .withColumn("value", F.array_join("parts.value", VERSION))
        .select("file", F.col("owner").alias("start"), base32_sha1(payload).alias("mended"))
    )
    digest = F.coalesce("digest", "mended")
    revisit = F.col("record_type") == "revisit"
    return records.join(joined, ["file", "start"], "left").select(
        "record_id", "record_type", "refers_to", "url", F.when(revisit, F.col("told_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("told_digest")).otherwise(digest).alias("payload_digest"),
        F.when(~revisit, digest == F.col("told_digest")).alias("intact"),
    )
