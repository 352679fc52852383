"""Finding people registered more than once when no column is equal in both registrations.

Registrations are compared only if their names are nearly the same: all words but one are equal in
any order and case, and that one differs by a character left out, put in, changed or exchanged with
its neighbor.  How much each agreement tells is learned from the data: chance agreement from how
often each value occurs, agreement of true pairs by expectation-maximisation over the counts of
agreement patterns.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import staged
from ..sources.tables import open_tables

EVIDENCE = ["budget", "preferred_neighborhood_id"]
AGREEMENTS = ["same_name", *(f"same_{c}" for c in EVIDENCE)]


def name_words(name: Column) -> Column:
    """The words of a name in lower case and alphabetical order."""
    return F.array_sort(F.filter(F.split(F.lower(name), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""))


def name_keys(words: Column) -> Column:
    """Keys of which nearly equal names share at least one.

    A key is one word and the others with at most one character left out; a name of one word has no
    word to hold on to and is keyed by itself.
    """

    def shortened(anchor: Column, rest: Column) -> Column:
        left_out = F.transform(F.sequence(F.lit(1), F.length(rest)), lambda k: F.concat(
            F.substr(rest, F.lit(1), k - 1), F.substr(rest, k + 1)))
        return F.transform(F.array_append(left_out, rest), lambda r: F.xxhash64(anchor, r))

    held = F.transform(words, lambda word, i: shortened(
        word, F.array_join(F.filter(words, lambda _, j: j != i), " ")))
    return F.array_distinct(F.when(F.size(words) == 1, shortened(F.lit(""), words[0])).otherwise(F.flatten(held)))


def pairs_within(keyed: DataFrame, most: int, column: str = "buyer_id") -> tuple[DataFrame, DataFrame]:
    """All pairs (``column``, other_``column``) of equal ``key`` in groups of up to ``most`` rows, and the rows of larger groups."""
    large = keyed.groupBy("key").count().where(F.col("count") > most).select("key")
    rest = keyed.join(large, "key", "left_anti").select("key", column)
    others = rest.withColumnRenamed(column, f"other_{column}")
    return rest.join(others, "key").where(F.col(column) < F.col(f"other_{column}")).drop("key"), keyed.join(large, "key", "left_semi")


def near_names(people: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (words, other_words) of nearly equal names, each name with itself among them, and the ``key`` of each name's groups.

    Names that share a key are one group where more than ``most`` do, else every pair is a group.
    """
    names = people.select("words").distinct()
    pairs, common = pairs_within(names.select("words", F.explode(name_keys(F.col("words"))).alias("key")), most, "words")
    near = staged(pairs.distinct().union(names.select("words", F.col("words").alias("other_words"))), "near-names")
    key = F.xxhash64("words", "other_words").alias("key")
    groups = near.select("words", key).union(near.where("words != other_words").select("other_words", key)).union(
        common.select("words", "key"))
    return near, staged(groups, "name-groups")


def agreeing_pairs(people: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Pairs of buyers with nearly equal names and the same email or one piece of evidence in common, each once.

    Where more than ``most`` buyers agree on a name and one thing, they must agree on all evidence, and
    each is compared with the first of its group, which keeps all of them connected.
    """
    shared = F.explode(F.array_compact(F.array(*(
        F.when(F.col(c).isNotNull(), F.xxhash64("key", F.lit(c), c)) for c in (*EVIDENCE, "email")))))
    keyed = staged(people.join(groups, "words").select("buyer_id", *EVIDENCE, shared.alias("key")), "shared-evidence")
    pairs, crowded = pairs_within(keyed, most)
    agreeing = crowded.dropna(subset=EVIDENCE)
    firsts = agreeing.groupBy("key", *EVIDENCE).agg(F.min("buyer_id").alias("_first"))
    chained = agreeing.join(firsts, ["key", *EVIDENCE]).where("_first < buyer_id").select(
        F.col("_first").alias("buyer_id"), F.col("buyer_id").alias("other_buyer_id"))
    return pairs.union(chained).distinct()


def pairs_by_known_evidence(people: DataFrame, near: DataFrame) -> dict[tuple, int]:
    """How many pairs of buyers have nearly equal names, by (same name, evidence known of both...), counted without listing them."""
    subsets = [s for n in range(len(EVIDENCE) + 1) for s in itertools.combinations(EVIDENCE, n)]
    known = [F.count_if(F.forall(F.array(F.lit(True), *(F.col(c).isNotNull() for c in s)), lambda k: k)) for s in subsets]
    counts = people.groupBy("words").agg(F.array(*known).alias("n"))
    both = near.join(counts, "words").join(counts.select(F.col("words").alias("other_words"), F.col("n").alias("m")), "other_words")
    same = F.col("words") == F.col("other_words")
    pairs = [F.sum(F.when(same, F.col("n")[i] * (F.col("n")[i] - 1) / 2).otherwise(F.col("n")[i] * F.col("m")[i]))
             for i in range(len(subsets))]
    found = {}
    for row in both.groupBy(same.alias("same")).agg(*pairs).collect():
        at_least = dict(zip(subsets, row[1:]))
        # Pairs of which exactly these are known: those with at least these, less those with more.
        for s in subsets:
            found[row[0], *(c in s for c in EVIDENCE)] = round(sum(
                (-1) ** (len(t) - len(s)) * n for t, n in at_least.items() if set(s) <= set(t)))
    return found


def compare(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """On what the two buyers of each pair agree; null where it is unknown of one of them."""
    other = people.select(*(F.col(c).alias(f"other_{c}") for c in people.columns))
    return pairs.join(people, "buyer_id").join(other, "other_buyer_id").select(
        "buyer_id", "other_buyer_id", (F.col("words") == F.col("other_words")).alias("same_name"),
        *((F.col(c) == F.col(f"other_{c}")).alias(f"same_{c}") for c in EVIDENCE),
        F.coalesce(F.col("email") == F.col("other_email"), F.lit(False)).alias("same_email"))


def chance_agreement(buyers: DataFrame, column: str) -> float:
    """How likely two buyers picked at random are to have the same value."""
    uses = buyers.where(F.col(column).isNotNull()).groupBy(column).count()
    total, squares = uses.agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
    return squares / total ** 2 if total else 0.5


def learn_weights(patterns: dict[tuple, int], chance: list[float | None], rounds: int = 200) -> dict[tuple, float]:
    """The probability that a pair is one person, for every pattern of agreements (true, false or null: unknown).

    ``chance`` holds, per agreement, its probability among different people, or None to learn that too.
    """
    total = sum(patterns.values())
    share = 0.1
    real, random = [0.9] * len(chance), [0.5 if c is None else min(max(c, 1e-9), 0.999) for c in chance]

    def match(pattern: tuple) -> float:
        odds = math.log(share / (1 - share))
        for agrees, m, u in zip(pattern, real, random):
            if agrees is not None:
                odds += math.log(m / u if agrees else (1 - m) / (1 - u))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))

    for _ in range(rounds if total else 0):
        belief = {p: match(p) for p in patterns}
        # One imagined pair of each kind keeps every probability off 0 and 1.
        share = (sum(n * belief[p] for p, n in patterns.items()) + 1) / (total + 2)
        for i, fixed in enumerate(chance):
            known = [(p[i], n, belief[p]) for p, n in patterns.items() if p[i] is not None]
            # True pairs agree more often than not; the imagined ones say so while there is little to learn from.
            real[i] = (sum(n * b for agrees, n, b in known if agrees) + 9) / (sum(n * b for _, n, b in known) + 10)
            if fixed is None:
                random[i] = (sum(n * (1 - b) for agrees, n, b in known if agrees) + 1) / (
                    sum(n * (1 - b) for _, n, b in known) + 2)
    return {p: match(p) for p in itertools.product((True, False, None), repeat=len(chance))}


def agreement_patterns(compared: DataFrame, people: DataFrame, near: DataFrame) -> dict[tuple, int]:
    """How many pairs with nearly equal names and different emails show each pattern of agreement.

    ``compared`` holds those that agree on something; all others are only counted.
    """
    patterns, apart = {}, pairs_by_known_evidence(people, near)
    # At most 54 rows, whatever the number of pairs.
    for *pattern, same_email, n in compared.groupBy(*AGREEMENTS, "same_email").count().collect():
        if not same_email:
            patterns[tuple(pattern)] = n
        known = (pattern[0], *(agrees is not None for agrees in pattern[1:]))
        apart[known] = apart.get(known, 0) - n
    for (same_name, *known), n in apart.items():
        if n > 0:
            pattern = (same_name, *(False if k else None for k in known))
            patterns[pattern] = patterns.get(pattern, 0) + n
    return patterns


def probable_duplicate_buyers(buyers: DataFrame, least_probability: float = 0.5, most: int = 200) -> DataFrame:
    """Pairs of registrations under different emails that are probably one person, with the probability.

    Buyers without a name are compared with nobody; a missing budget or neighborhood tells nothing.
    Ids only put the pair in order.
    """
    people = staged(buyers.select("buyer_id", "email", *EVIDENCE, name_words(F.col("name")).alias("words")).where(
        F.size("words") > 0), "buyer-names")
    near, groups = near_names(people, most)
    compared = staged(compare(agreeing_pairs(people, groups, most), people), "buyer-pairs")
    patterns = agreement_patterns(compared, people, near)
    learned = learn_weights(patterns, [None, *(chance_agreement(people, c) for c in EVIDENCE)])
    if any(learned[p] >= least_probability for p in patterns if not any(p[1:])):
        # A name alone convinces only where few names are equal by chance, so there are few such pairs to list.
        named = pairs_within(people.join(groups, "words").select("buyer_id", "key"), most)[0]
        compared = compared.union(compare(named, people)).distinct()
    weights = buyers.sparkSession.createDataFrame(
        [(*p, w) for p, w in learned.items()], ", ".join(f"{a} boolean" for a in AGREEMENTS) + ", match_probability double")
    same = [compared[a].eqNullSafe(weights[a]) for a in AGREEMENTS]
    return compared.where("NOT same_email").join(F.broadcast(weights), same).where(
        F.col("match_probability") >= least_probability).select("buyer_id", "other_buyer_id", "match_probability")


def probable_duplicate_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return probable_duplicate_buyers(open_tables(spark, data_dir)["buyers"])
