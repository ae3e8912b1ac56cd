"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules come first. Further rules reject what lies beyond a cutoff, and each stratum (language) gets the
cutoffs for which an exact binomial test bounds the share of good documents rejected, corrected for all
tests made. Languages with few labelled documents form one stratum together. A rule without a certified
cutoff rejects nothing in that stratum. DataFrame functions alone do the work.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelens.llm.text import written

SPACES = r"[\x20\x09-\x0D]+"
#: Most labelled documents that the list of abusive words is learned from, and most words on it.
FIT_ROWS, MOST_WORDS = 20_000, 500
#: One in so many labelled documents serves to find abusive words; the others certify cutoffs.
FIT_PART = 3
#: Each noise measure is divided by what is commonly taken as too much; the rule looks at the largest.
TOO_MUCH = {"symbols": 0.1, "exclamations": 0.1, "repeated_lines": 0.3, "repeated_words": 0.2}
CUTOFFS = {"noise": (0.5, 1.0, 2.0), "abuse": (0.0, 1.0, 2.0)}


def words(text: str = "text") -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES), "")


def abusive_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that labelled toxic documents hold and others don't, most frequent first; at most MOST_WORDS."""
    few = F.broadcast(labels.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(FIT_ROWS))
    found = docs.join(few, "doc_id").select("toxic", F.explode_outer(F.array_distinct(words())).alias("word"))
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    counts = found.groupBy("word").agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("other"))
    rows = counts.filter("toxic >= 3 and other * 50 <= toxic").orderBy(F.desc("toxic"), "word").limit(MOST_WORDS).collect()
    return [r.word for r in rows]


def measure(docs: DataFrame, abusive: list[str]) -> DataFrame:
    """docs' rows, each as struct `document`, with the counts that the rules use; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("stratum"),
                        words().alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"))
    return _with_repeats(split).select(
        "document", "stratum", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        "n_exclamations", F.size("lines").alias("n_lines"),
        (F.size(F.array_distinct(F.filter("words", lambda w: w.isin(abusive)))) if abusive else F.lit(0)).alias("n_abusive"))


def _with_repeats(split: DataFrame) -> DataFrame:
    """Add n_repeat_words, how many words lie in five-word windows that the text holds twice or more.

    Only texts with such a window sort theirs; equal windows then are neighbours. Each step is a column of
    its own, so that none is worked out again for every element.
    """
    hashes = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.transform(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 4, F.lit(0))),
                          lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, 5))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeated, F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))

    def is_repeat(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("placed", i - 1)["w"] == x["w"], F.lit(False)) | F.coalesce(F.get("placed", i + 1)["w"] == x["w"], F.lit(False))

    places = F.array_sort(F.transform(F.filter("placed", is_repeat), lambda x: x["i"]))
    covered = F.aggregate(places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
                          lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(5), i - a["last"])).alias("n")), lambda a: a["n"])
    return (hashes.withColumn("windows", windows).withColumn("placed", placed)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")))


def _chance_of_so_few(k: str, n: str, share: float) -> Column:
    """Probability of at most k rejections among n documents if each were rejected with this probability."""
    first = F.col(n) * F.log(F.lit(1 - share))
    odds = F.log(F.lit(share / (1 - share)))
    terms = F.aggregate(F.when(F.col(k) > 0, F.sequence(F.lit(1).cast("long"), F.col(k))).otherwise(F.array().cast("array<bigint>")),
                        F.struct(first.alias("term"), F.exp(first).alias("sum")),
                        lambda a, j: F.struct((a["term"] + F.log((F.col(n) - j + 1) / j) + odds).alias("term"),
                                              (a["sum"] + F.exp(a["term"] + F.log((F.col(n) - j + 1) / j) + odds)).alias("sum")), lambda a: a["sum"])
    return F.when(F.col(k) >= F.col(n) * share, 1.0).otherwise(terms)


def _scored(measured: DataFrame) -> DataFrame:
    """Add base_failed and the values that the two learned rules compare with their cutoffs."""
    n = F.greatest("n_words", F.lit(1))
    noise = F.greatest(F.col("n_symbols") / n / TOO_MUCH["symbols"], F.col("n_exclamations") / n / TOO_MUCH["exclamations"],
                       F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / TOO_MUCH["repeated_lines"],
                       F.col("n_repeat_words") / n / TOO_MUCH["repeated_words"])
    return measured.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "noise": noise, "abuse": F.col("n_abusive").cast("double")})


def certified_cutoffs(scored: DataFrame, labels: DataFrame, false_rejection: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Per stratum the cutoff of each rule (null: none holds): stratum, noise_cutoff, abuse_cutoff.

    With probability 1 - risk, every cutoff rejects at most the share `false_rejection` of its stratum's good
    documents. A lower cutoff rejects no fewer documents, so it passes only if all higher ones do, and a rule's
    cutoffs need no correction among themselves: each is held to risk divided by the number of strata and rules.
    Of those that pass, the one that best tells bad documents from good is taken.

    A stratum stands alone if it has twice the good documents that a test without a false rejection needs. All
    others are tested as one, whose row has a null stratum; it also holds for strata without a row.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    bad = {"noise": F.coalesce(F.col("quality") == 0, F.lit(False)), "abuse": F.coalesce(F.col("toxic") == 1, F.lit(False))}
    tries = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.col(rule) > c).alias("rejected"), bad[rule].alias("bad"))
             for rule, cutoffs in CUTOFFS.items() for c in cutoffs]
    values = scored.filter("not base_failed").select(F.col("document.doc_id").alias("doc_id"), "stratum", *CUTOFFS)
    labelled = values.join(labels.select("doc_id", "quality", "toxic"), "doc_id")
    counts = (labelled.select("stratum", good.alias("good"), F.explode(F.array(*tries)).alias("try")).groupBy("stratum", "try.rule", "try.cutoff")
              .agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("try.rejected")).alias("k"),
                   F.count_if(F.col("try.bad") & F.col("try.rejected")).alias("caught")))
    everywhere = Window.partitionBy(F.lit(1))
    strata = F.size(F.collect_set("stratum").over(everywhere))
    enough = 2 * F.log(risk / (strata * len(CUTOFFS))) / log(1 - false_rejection)
    pooled = (counts.withColumn("enough", enough).groupBy(F.when(F.col("n") >= F.col("enough"), F.col("stratum")).alias("stratum"), "rule", "cutoff")
              .agg(*(F.sum(c).alias(c) for c in ("n", "k", "caught"))))
    tests = F.size(F.collect_set(F.struct("stratum", "rule")).over(everywhere))
    passed = ((_chance_of_so_few("k", "n", false_rejection) <= risk / F.col("tests")) & (F.col("caught") > 5 * F.col("k")))
    best = F.max_by("cutoff", F.when(F.col("passed"), F.struct(F.col("caught") - 5 * F.col("k"), "cutoff")))
    chosen = pooled.withColumn("tests", tests).withColumn("passed", passed).groupBy("stratum", "rule").agg(best.alias("cutoff"))
    return chosen.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"{r}_cutoff") for r in CUTOFFS))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row of docs as struct `document`, with its measures, base_failed and kept.

    docs needs doc_id, text and lang, labels doc_id, quality and toxic; other columns are kept or ignored. A
    null text has no words and fails. A null language counts as a language. Labels that are null make a
    document neither good nor bad. A third of the labelled documents serves to find abusive words, the others to
    certify cutoffs. Languages with too few of them share their cutoffs; if they have too few even together,
    only the fixed rules reject there.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(FIT_PART))
    scored = written(_scored(measure(docs, abusive_words(docs.select("doc_id", "text"), labels.filter(part == 0).select("doc_id", "toxic")))), "measured")
    cutoffs = written(certified_cutoffs(scored, labels.filter(part != 0)), "cutoffs")
    shared = cutoffs.filter("stratum is null").first()
    alone = cutoffs.filter("stratum is not null").withColumn("alone", F.lit(True))

    used = {f"{r}_cutoff": F.when(F.col("alone"), F.col(f"{r}_cutoff")).otherwise(F.lit(shared and shared[f"{r}_cutoff"]).cast("double")) for r in CUTOFFS}
    fine = [F.coalesce(F.col(r) <= F.col(f"{r}_cutoff"), F.lit(True)) for r in CUTOFFS]
    return scored.join(alone, "stratum", "left").withColumns(used).drop("alone").withColumn("kept", ~F.col("base_failed") & fine[0] & fine[1])
