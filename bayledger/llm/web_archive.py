"""Web pages in WARC archives: writing, and reading back with verified record boundaries.

Archives are written and read by Spark's text source, so they may lie in any
store that Spark reaches. A record starts with a line such as `WARC/1.1`, but a
payload may hold that line too. The reader therefore takes every such line as a
candidate, computes where its record would end, and keeps only candidates that
a chain of such ends reaches from the start of the file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from bayledger.llm.common import read_table, saved
from bayledger.session import in_checkpoint_dir

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
#: Payloads under so many bytes are always written in full.
SMALL = 100


def write_archives(pages: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Writes a record for each row of pages (page_id, url, html) to new files in `folder`.

    Of equal payloads of at least 100 bytes, the smallest page_id is written in
    full and the others as revisits of it. A null page counts as empty, and a
    null address is left out. A page without page_id gets a random record id, and
    is a revisit only of a page that has one. Other values of `page_id` must be
    unique; other columns are not read.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html")})
    copies = (pages.where(F.col("bytes") >= SMALL).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    pages = pages.join(copies, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda page: F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("page:"), page.cast("string")), F.expr("concat('uuid:', uuid())")), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
                      F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
                      F.date_format(F.current_timestamp(), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
                      F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
                      F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("first")), F.lit(
                          "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
                      F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
                      F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
                      F.octet_length(block).cast("string"), F.lit(BREAK), block)
    pages.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", compression).text(folder)


def field(value: Column, name: str) -> Column:
    """A header field of a record; null where it's missing."""
    head = F.substring_index(value, BREAK, 1)
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1), F.lit(""))


def block_bytes(value: Column) -> Column:
    """The length that a record states for its block."""
    return F.coalesce(field(value, "Content-Length").try_cast("long"), F.lit(0))


def record_bytes(value: Column) -> Column:
    """The length, after its first line, that a record should have by its own header."""
    return F.octet_length(F.substring_index(value, BREAK, 1)) + 2 * len(BREAK) + block_bytes(value)


def parsed(records: DataFrame) -> DataFrame:
    """Adds what each record in `value` says of itself, and the size and digest of its payload."""
    value = F.col("value")
    start = F.octet_length(F.substring_index(value, BREAK, 1)) + len(BREAK) + 1
    records = records.withColumn("body", F.substring(value.cast("binary"), start, block_bytes(value).cast("int")))
    http = F.octet_length(F.substring_index(F.col("body").cast("string"), BREAK, 1)) + len(BREAK) + 1
    records = records.withColumn("body", F.substring("body", http, F.octet_length("body")))
    return records.withColumns({
        "needs": record_bytes(value), "record_type": field(value, "WARC-Type"), "record_id": field(value, "WARC-Record-ID"),
        "refers_to": field(value, "WARC-Refers-To"), "payload_bytes": F.octet_length("body").cast("long"),
        "payload_digest": F.sha2("body", 256)}).drop("body")


def candidates(spark: SparkSession, folder: str, magic: str = MAGIC, payload: bool = False) -> DataFrame:
    """(file, at, next, ...) for every line in the archives that may start a record.

    `at` and `next` are the places, in the uncompressed file, of the line and
    of the record that would follow. With `payload`, `value` holds the bytes up
    to the next such line; without, only what they say if they are a whole record.
    """
    chunks = spark.read.option("lineSep", magic).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.col("value"), F.octet_length("value").alias("length"))
    found = chunks.withColumn("needs", record_bytes(F.col("value"))) if payload else parsed(chunks).drop("value")
    order = Window.partitionBy("file").orderBy("part", "row")
    found = found.withColumns({"number": F.row_number().over(order), "end": F.sum(F.col("length") + len(magic)).over(order)})
    # The first chunk is what stands before the first such line: nothing, in a sound archive.
    found = found.withColumn("at", F.col("end") - F.col("length") - 2 * len(magic)).where("number > 1")
    return found.withColumn("next", F.col("at") + len(magic) + F.col("needs")).drop("part", "row", "number", "end")


def chained(found: DataFrame) -> DataFrame:
    """The candidates that record ends reach from the start of each file, with `whole`: the next candidate follows at once.

    Neighbours that follow each other form a run. Pointers lead from each place
    where a run is entered to the place where it is left, and double their
    reach in every step, so a file takes as many steps as the logarithm of the
    number of its payloads that hold the magic line.
    """
    order = Window.partitionBy("file").orderBy("at")
    following = F.lead("at").over(order)
    runs = found.withColumn("whole", F.coalesce(F.col("next") == following, following.isNull()))
    runs = runs.withColumn("run", F.coalesce(F.sum((~F.col("whole")).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    runs = saved(runs)
    exits = runs.groupBy("file", "run").agg(F.max("next").alias("leaves"))
    start = runs.where("at = 0").select("file", "at", "run")
    entries = runs.join(exits.select("file", F.col("leaves").alias("at")), ["file", "at"]).select("file", "at", "run").unionAll(start).distinct()
    jump = saved(entries.join(exits, ["file", "run"]).select("file", "at", F.col("leaves").alias("to")))
    reached, count = start.select("file", "at"), -1
    while True:
        reached = saved(reached.unionAll(reached.join(jump, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct())
        now = reached.count()
        if now == count:
            break
        count = now
        jump = saved(jump.join(jump.select("file", F.col("at").alias("to"), F.col("to").alias("far")), ["file", "to"], "left")
                     .select("file", "at", F.coalesce("far", "to").alias("to")))
    entered = entries.join(reached, ["file", "at"]).groupBy("file", "run").agg(F.min("at").alias("entry"))
    return runs.join(entered, ["file", "run"]).where("at >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, folder: str, version: str = "1.1") -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest) of every record in the archives.

    Payload figures are those of what stands in the record; a revisit's are of
    nothing. Text before the first record, or a file whose chain breaks, gives
    the records up to there. An empty folder of archives gives no rows. Many
    public archives are of `version` 1.0; files of other versions give no rows.
    """
    magic = f"WARC/{version}\r\n"
    fields = ["record_type", "record_id", "refers_to", "payload_bytes", "payload_digest"]
    records = chained(candidates(spark, folder, magic))
    cut = saved(records.where("not whole").select("file", "at", "next"))
    if not cut.isEmpty():
        # These payloads hold the magic line: their chunks are put together again.
        pieces = candidates(spark, folder, magic, payload=True).withColumnRenamed("at", "place").drop("next")
        pieces = (pieces.join(cut, "file").where("place >= at and place < next").groupBy("file", "at")
                  .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("pieces")))
        value = F.array_join(F.transform("pieces", lambda x: x.value), magic)
        records = records.where("whole").select(*fields).unionAll(parsed(pieces.select(value.alias("value"))).select(*fields))
    return records.select(*fields)


def pages_through_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages to archives in `folder`, reads them back, and returns what each page's record holds.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    A revisit's payload is that of the page it refers to. A page without page_id
    gives a row without one.
    """
    write_archives(pages, folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = saved(read_archives(pages.sparkSession, folder).withColumns(
        {"page_id": number(F.col("record_id")), "refers_to": number(F.col("refers_to"))}))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    originals = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to")
    return records.where("record_type = 'response'").select(*columns).unionAll(revisits.select(*columns))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record holds it, after writing the archives and reading them back."""
    return pages_through_archives(read_table(spark, folder, "pages"), in_checkpoint_dir(spark, f"archives-{uuid.uuid4().hex}"))
