"""Secrets in texts, judged by how their values are spread over the corpus.

Three base patterns (assigned values, access keys, long hexadecimal strings) always count.
Further candidates, long mixed tokens, count only if they look live. A value that many owners
share in many repositories was copied from documentation or a library; one that few owners
hold, however often, or that one repository takes to many owners, may be a real key. The
document's source is its owner; its doc_id is the repository.

Everything runs as DataFrame expressions. Only hashes of candidate values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dispatchlake.llm.staging import staged

# Kind, pattern, group that holds the value, and the least length of that group.
BASE_PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Whole tokens of 20 and more characters with a digit, an upper-case and a lower-case letter.
TOKEN_PATTERN = (
    "token",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}",
    0,
    20,
)
KINDS = [kind for kind, *_ in (*BASE_PATTERNS, TOKEN_PATTERN)]
# A value with more owners and more repositories than these is a copied example.
LIVE_OWNERS, LIVE_REPOSITORIES = 3, 3
MASK = "[secret]"


# What is read of a match before its place is known: lengths of the text before it and of the
# match in code points, and its value's hash and length.
MATCH = "array<struct<rank:int,gap:int,length:int,value:bigint,size:int>>"
# A text is masked in pieces of this many characters.
PIECE = 4_096


def _matches(text: Column, rank: int, pattern: str, group: int) -> Column:
    """The leftmost, not overlapping matches of a pattern in order."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    read = F.transform(
        parts,
        lambda p: F.struct(
            F.lit(rank).alias("rank"), F.char_length(p["gap"]).alias("gap"), F.char_length(p["match"]).alias("length"),
            F.xxhash64(p["value"]).alias("value"), F.char_length(p["value"]).alias("size"),
        ),
    )
    return F.when(text.rlike(pattern), read).otherwise(F.array().cast(MATCH))


def _placed(scanned: DataFrame) -> DataFrame:
    """One row per candidate: row, doc_id, source, rank of the kind, start, end and value hash.

    Lengths are summed up over rows, not in an array, so a text with very many matches takes
    time in proportion to them. Tokens that overlap a base span are left out.
    """
    in_order = Window.partitionBy("row", "rank").orderBy("pos")
    found = scanned.select("row", "doc_id", "source", F.posexplode("matches").alias("pos", "m")).select("row", "doc_id", "source", "pos", "m.*")
    least = F.element_at(F.array(*(F.lit(p[3]) for p in (*BASE_PATTERNS, TOKEN_PATTERN))), F.col("rank") + 1)
    spans = (
        found.withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(in_order).cast("int"))
        .filter(F.col("size") >= least)
        .select("row", "doc_id", "source", "rank", (F.col("end") - F.col("length")).alias("start"), "end", "value")
    )
    is_base = F.col("rank") < len(BASE_PATTERNS)
    ends_after = F.max(F.when(is_base, F.col("end"))).over(Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(is_base, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    overlaps = F.coalesce(ends_after > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    return spans.withColumn("overlaps", overlaps).filter(is_base | ~F.col("overlaps")).drop("overlaps")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def live_values(candidates: DataFrame, live_owners: int = LIVE_OWNERS, live_repositories: int = LIVE_REPOSITORIES) -> DataFrame:
    """(value, repositories, owners, live) per value hash of ``candidates`` (value, doc_id, source).

    Both are counted as distinct values, so a value that a third of all documents share is
    counted in pieces. All null owners count as one owner, and null repositories as one.
    """
    spread = candidates.groupBy("value").agg(
        F.count_distinct(F.struct("doc_id")).alias("repositories"), F.count_distinct(F.struct("source")).alias("owners")
    )
    return spread.withColumn("live", (F.col("owners") <= live_owners) | (F.col("repositories") <= live_repositories))


def find_secrets(docs: DataFrame, live_owners: int = LIVE_OWNERS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a number (row, doc_id, text_hash), and the values found in them
    (row, doc_id, text_hash, rank of the kind, start, end, live, secret).

    Places are code points from 0, the end exclusive. ``secret`` holds for the base spans and
    for those mixed tokens that look live and do not overlap a base span. A null text is empty.
    Repeated rows are found each and count once as an owner's.
    """
    text = F.coalesce("text", F.lit(""))
    matches = F.flatten(F.array(*(_matches(text, rank, p[1], p[2]) for rank, p in enumerate((*BASE_PATTERNS, TOKEN_PATTERN)))))
    scanned = staged(
        docs.select("doc_id", "source", F.xxhash64(text).alias("text_hash"), matches.alias("matches")).withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    rows = scanned.select("row", "doc_id", "text_hash")
    candidates = staged(_placed(scanned), "secret-values")
    verdicts = staged(live_values(candidates, live_owners), "secret-verdicts")
    found = candidates.join(verdicts, "value").select(
        "row", "rank", "start", "end", "live", ((F.col("rank") < len(BASE_PATTERNS)) | F.col("live")).alias("secret")
    )
    return rows, found


def secret_report(docs: DataFrame, live_owners: int = LIVE_OWNERS) -> DataFrame:
    """Per document the number of base spans of each kind, a digest of them, and all spans as text."""
    rows, found = find_secrets(docs, live_owners)
    span, is_base = F.struct("start", "rank", "end"), F.col("rank") < len(BASE_PATTERNS)
    judged = found.groupBy("row").agg(
        *(F.count_if(F.col("rank") == rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(BASE_PATTERNS)),
        F.sort_array(F.collect_list(F.when(is_base, span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("secret"), span))).alias("spans"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_copied"),
    )
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return rows.join(judged, "row", "left").select(
        "doc_id", *(count(f"n_{kind}") for kind, *_ in BASE_PATTERNS), F.sha2(F.coalesce(_listed(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"), count("n_live"), count("n_copied"),
    )


def _masked_pieces(found: DataFrame) -> DataFrame:
    """(row, pieces): for each piece of a text that secrets touch, the parts of it to cut out, in
    order, and whether a mask takes their place. Overlapping secrets share one mask."""
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    cuts = found.filter("secret").select("row", F.greatest("start", covered).alias("start"), "end", (F.col("start") >= covered).alias("masked")).filter("start < end")
    touched = F.sequence(F.floor(F.col("start") / PIECE).cast("int"), F.floor((F.col("end") - 1) / PIECE).cast("int"))
    local = cuts.withColumn("piece", F.explode(touched)).withColumn("offset", F.col("piece") * PIECE)
    cut = F.struct(
        F.greatest(F.col("start") - F.col("offset"), F.lit(0)).alias("start"),
        F.least(F.col("end") - F.col("offset"), F.lit(PIECE)).alias("end"),
        (F.col("masked") & (F.col("start") >= F.col("offset"))).alias("masked"),
    )
    by_piece = local.groupBy("row", "piece").agg(F.sort_array(F.collect_list(cut)).alias("cuts"))
    return by_piece.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("piece", "cuts"))).alias("pieces"))


def mask_secrets(docs: DataFrame, live_owners: int = LIVE_OWNERS, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; no document is dropped and the columns stay.

    Overlapping secrets share one mask. Texts without secrets, null ones too, stay as they are.
    """
    rows, found = find_secrets(docs, live_owners)
    touched = rows.join(_masked_pieces(found), "row").dropDuplicates(["doc_id", "text_hash"])
    pieces = staged(touched.select("doc_id", "text_hash", "pieces"), "secret-pieces")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    joined = packed.join(pieces, packed.row.doc_id.eqNullSafe(pieces.doc_id) & (packed.text_hash == pieces.text_hash), "left")
    text = F.col("row.text")

    def without(piece: Column, cuts: Column) -> Column:
        def cut(done: Column, c: Column) -> Column:
            kept = F.substring(piece, done["at"] + 1, c["start"] - done["at"])
            return F.struct(c["end"].alias("at"), F.concat(done["out"], kept, F.when(c["masked"], mask).otherwise("")).alias("out"))

        rest = lambda done: F.concat(done["out"], F.substring(piece, done["at"] + 1, F.lit(PIECE)))
        return F.aggregate(cuts, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)

    in_pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    masked = F.array_join(F.transform(in_pieces, lambda piece, k: F.coalesce(without(piece, F.try_element_at("pieces", k)), piece)), "")
    return joined.select(*[F.when(F.col("pieces").isNotNull(), masked).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
