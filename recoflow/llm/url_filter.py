"""URL filter: rules by host and path, and two character models for URLs that no rule decides.

The models are variable-order Markov models, one of accepted and one of rejected URLs. Each
predicts a character from up to three before it; a longer context counts for more the more often
it was seen, and shorter ones fill in. The mean difference of the two log-likelihoods per
character is compared with a threshold set on labelled URLs that the models never saw.

Everything is a DataFrame expression. Counts are kept per distinct four-character string, so the
model's tables stay small however many URLs there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from recoflow.llm.text import ascii_lower, columns_except, unused_name
from recoflow.sources.scratch import materialise

ORDER = 4                   # characters of the longest string counted: three of context, one predicted
PRIOR = 4.0                 # how many observations the next shorter context counts for
CHARACTERS = 256
SCORE_STEPS = 50            # threshold candidates per unit of score
FOLDS = 5
START, END = "\u0002", "\u0003"


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Text and verdict of the longest rule that fits, else NULL."""
    fitting = [F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
                      F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def character_strings(address: Column) -> Column:
    """One string of ORDER characters for every character of the address and its end."""
    padded = F.concat(F.lit(START * (ORDER - 1)), address, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(address) + 1), lambda at: F.substring(padded, at, F.lit(ORDER)))


def likelihood_differences(strings: DataFrame) -> DataFrame:
    """``difference`` of the models' log-probabilities for the last character of every string.

    ``strings`` has each distinct string's counts in accepted and rejected URLs, which may be 0.
    """
    labels = ("accepted", "rejected")
    levels = {ORDER: strings.withColumnRenamed("string", "s")}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = (levels[size + 1].groupBy(F.expr("substring(s, 2)").alias("s"))
                        .agg(*[F.sum(x).alias(x) for x in labels]))
    known = None
    for size in range(1, ORDER + 1):
        context = Window.partitionBy(F.substring("s", 1, size - 1))
        level = levels[size].select("s", F.expr("substring(s, 2)").alias("shorter"), *labels,
                                    *[F.sum(x).over(context).alias(f"{x}_context") for x in labels])
        if known is None:
            level = level.select("*", *[F.lit(1.0 / CHARACTERS).alias(f"{x}_p") for x in labels])
        else:
            level = level.join(known, "shorter")
        known = level.select(F.col("s").alias("shorter"), *[
            ((F.col(x) + PRIOR * F.col(f"{x}_p")) / (F.col(f"{x}_context") + PRIOR)).alias(f"{x}_p") for x in labels])
    return known.select(F.col("shorter").alias("string"), (F.ln("accepted_p") - F.ln("rejected_p")).alias("difference"))


def score_addresses(labelled: DataFrame) -> DataFrame:
    """Score every distinct ``address``; ``verdict`` (allow, block or NULL) labels some of them.

    One labelled address in FOLDS, marked ``held_out``, is left out of the models.
    """
    # An address becomes one row per character; spread first, as Spark gathers small rows in few tasks.
    tasks = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = labelled.repartition(tasks, "address").withColumn("held_out", F.pmod(F.xxhash64("address"), F.lit(FOLDS)) == 0)
    strings = known.select("*", F.explode(character_strings(F.col("address"))).alias("string"))
    learned = lambda verdict: F.count_if(~F.col("held_out") & (F.col("verdict") == verdict)).cast("double")
    counts = strings.groupBy("string").agg(learned("allow").alias("accepted"), learned("block").alias("rejected"))
    differences = likelihood_differences(materialise(counts, "url-strings"))
    return (strings.join(differences, "string").groupBy("address")
            .agg(F.first("verdict").alias("verdict"), F.first("held_out").alias("held_out"),
                 F.avg("difference").alias("score")))


def calibrated_threshold(scores: DataFrame) -> float | None:
    """The score that best separates held-out accepted from rejected URLs; None without both kinds."""
    steps = (scores.where("held_out AND verdict IS NOT NULL")
             .groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.count_if(F.col("verdict") == "allow").alias("allowed"),
                  F.count_if(F.col("verdict") == "block").alias("blocked")))
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda x: F.coalesce(F.sum(x).over(below), F.lit(0)) / F.nullif(F.sum(x).over(everything), F.lit(0))
    best = (steps.select("step", (share("blocked") - share("allowed")).alias("gain")).where("gain IS NOT NULL")
            .orderBy(F.desc("gain"), "step").first())
    return best and best.step / SCORE_STEPS


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    URLs that a rule decides are the models' examples. Without examples of both kinds every other
    URL is allowed. A NULL URL, or one without ``://``, has an empty host and path and is scored
    like any other; repeated rows are judged alike. Columns of ``pages`` named like a new column
    are replaced.
    """
    host, path, address, decided = (unused_name(pages, c) for c in ("_host", "_path", "_address", "_decided"))
    url = F.col(url_col).cast("string")
    plain = pages.withColumns({host: url_host(url), path: url_path(url)}).withColumns({
        address: F.concat(host, path), decided: longest_rule(rules, F.col(host), F.col(path))})
    addresses = plain.groupBy(F.col(address).alias("address")).agg(F.max(f"{decided}.verdict").alias("verdict"))
    scores = materialise(score_addresses(addresses), "url-scores")
    threshold, score = calibrated_threshold(scores), unused_name(pages, "_score")
    judged = F.lit("allow") if threshold is None else F.when(F.col(score) >= threshold, "allow").otherwise("block")
    scored = plain.join(scores.select(F.col("address").alias(address), F.col("score").alias(score)), address)
    return scored.select(*columns_except(pages, "host", "path", "rule", "verdict", "score"),
                         F.col(host).alias("host"), F.col(path).alias("path"), F.col(f"{decided}.rule").alias("rule"),
                         F.coalesce(f"{decided}.verdict", judged).alias("verdict"), F.col(score).alias("score"))
