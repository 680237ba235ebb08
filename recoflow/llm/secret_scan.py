"""Secret scan: fixed patterns, and tokens that only one owner uses.

Every candidate is judged by ownership over the whole corpus: one that several owners or many
repositories have in their documents is a widely copied example, one that a single owner has in a
few looks like a live credential. Copies of a document count once, for the first of them.

Fixed patterns (assignments to a password-like name, access key ids, long hexadecimal strings) are
always listed, with that verdict. Other long tokens of mixed characters are listed if live.

Everything is a DataFrame expression. Texts are searched once; only the tokens' hashes and
lengths are shuffled, combined before they move. Positions are running sums over the matches of a
document, so the work grows in step with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recoflow.llm.text import row_key, unused_name
from recoflow.sources.scratch import materialise

# Pattern, the group whose length counts, and its least length. In the order in which kinds with
# the same start are listed.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
OWNED = "owned"
# A run of at least 24 token characters with a digit, a capital and a small letter.
MIXED_TOKEN = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])"
               r"(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{24,}+")
SEARCHED = PATTERNS | {OWNED: (MIXED_TOKEN, 0, 24)}
MAX_OWNERS = 1
MAX_REPOSITORIES = 10
MATCH = "struct<rank:int,place:int,before:int,length:int,counted:int,value:bigint>"
SECRET = "struct<start:int,end:int,kind:string,live:boolean,free_from:int>"


def pattern_matches(text: Column, rank: int, pattern: str, group: int) -> Column:
    """Every match of ``pattern`` in order as an array of MATCH: the characters between it and the match
    before, its length, that of ``group`` and a hash of what ``group`` holds."""
    expression = F.lit(pattern)
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                           F.regexp_extract_all(text, expression, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, expression, F.lit(group)).alias("counted"))
    found = F.transform(F.filter(matches, lambda m: m["match"].isNotNull()), lambda m, place: F.struct(
        F.lit(rank).alias("rank"), place.alias("place"), F.length(m["before"]).alias("before"),
        F.length(m["match"]).alias("length"), F.length(m["counted"]).alias("counted"),
        F.xxhash64(m["counted"]).alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{MATCH}>"))


def placed_spans(found: DataFrame) -> DataFrame:
    """One row per span: those of the fixed patterns, and mixed tokens that meet none of them."""
    kinds, owned = F.lit(list(SEARCHED)), len(PATTERNS)
    rows = found.select("*", F.explode("matches").alias("match")).select("*", "match.*").drop("matches", "match")
    so_far = Window.partitionBy("document", "rank").orderBy("place")
    spans = (rows.withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far).cast("int"))
             .withColumn("start", F.col("end") - F.col("length"))
             .where(F.col("counted") >= F.element_at(F.lit([least for *_, least in SEARCHED.values()]), F.col("rank") + 1)))
    # Of the fixed spans that start before a token's end, one reaches into the token if the furthest does.
    is_fixed = F.col("rank") < owned
    by_reach = Window.partitionBy("document").orderBy(F.when(is_fixed, F.col("start")).otherwise(F.col("end") - 1), "rank")
    reached = F.max(F.when(is_fixed, F.col("end"))).over(by_reach.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("reached", F.coalesce(reached, F.lit(0))).where(is_fixed | (F.col("reached") <= F.col("start")))
            .select("document", "key", "repository", "owner", "value", "start", "rank", "end",
                    F.element_at(kinds, F.col("rank") + 1).alias("kind")))


def live_values(candidates: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """The values that few enough owners and repositories have."""
    first_copy = F.min(F.struct("repository", "owner")).alias("first")
    return (candidates.groupBy("value", "key.text").agg(first_copy).groupBy("value")
            .agg(F.count_distinct("first.owner").alias("owners"),
                 F.count_distinct(F.coalesce(F.col("first.repository").cast("string"), F.col("text").cast("string")))
                 .alias("repositories"))
            .where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
            .select("value", F.lit(True).alias("live")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``docs`` with ``secrets``, by start: an array of start, end (characters, end exclusive), kind, live and
    free_from, the end of what earlier spans cover.

    A candidate is live if at most ``max_owners`` owners and ``max_repositories`` repositories have
    it. Matches of the fixed patterns are all listed; other tokens, of kind ``owned``, only if live.
    A NULL owner counts as one owner, every text without a repository as one of its own. NULL and
    empty texts have no secrets. Repeated rows are judged alike. A column of ``docs`` named
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    matches = [pattern_matches(text, rank, pattern, group) for rank, (pattern, group, _) in enumerate(SEARCHED.values())]
    found = docs.select(row_key(id_col, text_col).alias("key"), F.col(repository_col).alias("repository"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                        F.concat(*matches).alias("matches")).where(F.size("matches") > 0)
    # Written out, so that every later step sees the same numbers.
    found = materialise(found.withColumn("document", F.monotonically_increasing_id()), "secret-candidates")

    candidates = placed_spans(found)
    judged = (candidates.join(live_values(candidates, max_owners, max_repositories), "value", "left")
              .withColumn("live", F.coalesce("live", F.lit(False))).where(F.col("live") | (F.col("kind") != OWNED)))
    earlier = Window.partitionBy("document").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = F.array_sort(F.collect_set(F.struct("start", "rank", "end", "kind", "live", "free_from")))
    listed = (judged.withColumn("free_from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
              .groupBy("key").agg(spans.alias("spans")))
    key = unused_name(docs, "key")
    secrets = listed.select(F.col("key").alias(key), F.transform("spans", lambda s: F.struct(
        s["start"], s["end"], s["kind"], s["live"], s["free_from"])).alias("secrets"))
    return (docs.drop("secrets").withColumn(key, row_key(id_col, text_col)).join(secrets, key, "left")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(f"array<{SECRET}>"))).drop(key))


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced; overlapping spans count as one."""
    def join_pieces(wide: Column) -> Column:
        piece = lambda start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
        masked = F.transform(secrets, lambda s: F.when(s["start"] < s["free_from"], "").otherwise(
            F.concat(piece(s["free_from"], s["start"]), F.lit(mask))))
        last = F.array_max(F.transform(secrets, lambda s: s["end"]))
        return F.concat(F.array_join(masked, ""), piece(last, F.length(text)))

    # Four bytes a character, so that a piece is cut out without counting from the start. The array
    # of one has them encoded once, not for every piece.
    return F.when(F.size(secrets) > 0, F.transform(F.array(F.encode(text, "UTF-32")), join_pieces)[0]).otherwise(text)
