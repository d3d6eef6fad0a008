"""Quality filtering by a learned decision list.

Texts are described by a few counts. From a bounded sample of labelled documents,
sequential covering grows one rule at a time: a conjunction of thresholds that singles
out bad documents, pruned on documents it was not grown on. The rules become one ordered
Spark conditional expression that applies to the whole corpus.
"""

from __future__ import annotations

from math import log2
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import SPACES, computed, documents, set_aside, words
from meterflow.session import table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What rules may test: ratios, so that they mean the same for short and long texts.
FEATURES = {
    "mean_word_chars": lambda: F.try_divide("word_chars", "n_words"),
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "marks_per_word": lambda: F.try_divide("n_marks", "n_words"),
    "capital_share": lambda: F.try_divide("n_capitals", "word_chars"),
    "dup_line_share": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "repeat_share": lambda: F.try_divide("n_repeat_words", "n_words"),
}

Literal = tuple[str, bool, float]  # feature, whether it must be above, threshold


def _count_chars(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _windows(tokens: Column, n: Column, room: Column) -> Column:
    """The 3-word windows of a text as sorted numbers, equal windows side by side.

    A number is the hash of the three words with the window's position in the low bits,
    below ``room``, a power of two.
    """
    at = F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0)))
    window = lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))
    return F.sort_array(F.transform(at, lambda i: window(i).bitwiseAND(-room).bitwiseOR(i.cast("long"))))


def _covered(windows: Column, room: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""
    alike = lambda x, i: x.bitwiseXOR(F.get(windows, i + 1)).bitwiseAND(-room) == 0
    pairs = F.filter(F.transform(windows, lambda x, i: F.when(alike(x, i), F.array(x, F.get(windows, i + 1)))),
                     F.isnotnull)
    again = F.array_distinct(F.flatten(pairs))
    return F.aggregate(
        F.sort_array(F.transform(again, lambda x: x.bitwiseAND(room - 1))),
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(p - acc["last"], F.lit(3))).alias("n")),
        lambda acc: acc["n"])


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` with the text counts as long columns; a null text counts as empty.

    The text column is ``text``. Columns of ``docs`` that bear a count's name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    added = ("_words", "_lines", "_room", "_windows")
    seen = computed(docs.drop(*COUNTS, "n_marks", "n_capitals", "n_lines", *added),
                    _words=words(F.col("text")),
                    _lines=F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != ""))
    n = F.size("_words")
    room = F.pow(F.lit(2.0), F.ceil(F.log2(n + 1.0))).cast("long")
    seen = computed(computed(seen, _room=room), _windows=_windows(F.col("_words"), n, F.col("_room")))
    long = lambda c: c.cast("long")
    return computed(
        seen, n_words=long(n), word_chars=long(F.length(F.array_join("_words", ""))),
        n_symbols=_count_chars(text, r"[^#*$%&|<>]+"), n_marks=_count_chars(text, r"[^!?]+"),
        n_capitals=_count_chars(text, r"[^A-Z]+"), n_lines=long(F.size("_lines")),
        n_dup_lines=long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
        n_repeat_words=long(F.when(n > 3, _covered(F.col("_windows"), F.col("_room"))).otherwise(0))).drop(*added)


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


Example = tuple[dict[str, float], bool]  # features, whether the document is bad


def _holds(rule: list[Literal], x: dict[str, float]) -> bool:
    return all((x[f] > t) == above for f, above, t in rule)


def _best_literal(examples: list[Example], features: list[str]) -> Literal | None:
    """The threshold with the highest information gain about bad documents."""
    bad = sum(y for _, y in examples)
    base, best, choice = log2(bad / len(examples)), 0.0, None
    for f in features:
        ranked = sorted(((x[f], y) for x, y in examples), key=itemgetter(0))
        below_bad = 0
        for i, (value, y) in enumerate(ranked[:-1], 1):
            below_bad += y
            if value == ranked[i][0]:
                continue
            for above, p, n in ((False, below_bad, i), (True, bad - below_bad, len(ranked) - i)):
                gain = p * (log2(p / n) - base) if p else 0.0
                if gain > best:
                    best, choice = gain, (f, above, (value + ranked[i][0]) / 2)
    return choice


def learn_rules(examples: list[Example], min_precision: float = 0.95, min_bad: int = 5) -> list[list[Literal]]:
    """Rules that find bad documents, in the order in which they were learned.

    Two thirds of the examples grow a rule, the rest prune it. Learning ends when a rule
    is right for less than ``min_precision`` of the held-back examples that it covers or
    covers fewer than ``min_bad`` bad ones.
    """
    rules: list[list[Literal]] = []
    growing = [e for i, e in enumerate(examples) if i % 3]
    pruning = examples[::3]
    features = list(examples[0][0]) if examples else []
    while sum(y for _, y in growing) >= min_bad:
        rule: list[Literal] = []
        covered = growing
        while not all(y for _, y in covered):
            literal = _best_literal(covered, features)
            if literal is None:
                break
            rule.append(literal)
            covered = [e for e in covered if _holds([literal], e[0])]

        def worth(r: list[Literal]) -> tuple[float, int]:
            hits = [y for x, y in pruning if _holds(r, x)]
            return (sum(hits) + 1) / (len(hits) + 2), -len(r)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        hits = [y for x, y in pruning if _holds(rule, x)]
        if not rule or sum(hits) < max(min_bad // 2, min_precision * len(hits)):
            break
        rules.append(rule)
        growing = [e for e in growing if not _holds(rule, e[0])]
        pruning = [e for e in pruning if not _holds(rule, e[0])]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> list[list[Literal]]:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored); an id with
    both labels counts as good. Without labels there are no rules. Only documents that
    pass the base test teach anything.
    """
    chosen = (labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = describe(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).filter(~base_failed())
    rows = (known.select(*[F.coalesce(f(), F.lit(0.0)).alias(n) for n, f in FEATURES.items()],
                         (F.col("quality") == 0).alias("bad"), F.xxhash64("doc_id", "text").alias("order"))
            .orderBy("order").collect())
    return learn_rules([({n: r[n] for n in FEATURES}, r.bad) for r in rows])


def verdict(rules: list[list[Literal]]) -> Column:
    """The rules as one ordered conditional: the number of the first that rejects, else null."""
    result = F.when(base_failed(), F.lit(0))
    for no, rule in enumerate(rules, 1):
        tests = [F.coalesce(FEATURES[f](), F.lit(0.0)) > t if above else F.coalesce(FEATURES[f](), F.lit(0.0)) <= t
                 for f, above, t in rule]
        condition = tests[0]
        for t in tests[1:]:
            condition &= t
        result = result.when(condition, F.lit(no))
    return result


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base test nor a learned rule rejects, columns unchanged."""
    rules = fit_rules(docs, labels)
    rows, restore = set_aside(docs, "text")
    return restore(describe(rows).filter(verdict(rules).isNull()))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict for every document; ``rule`` numbers the rule that rejected it (0: base)."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    rule = verdict(fit_rules(docs, read_labels(spark, data_dir)))
    return describe(docs).select("doc_id", *COUNTS, base_failed().alias("base_failed"), rule.isNull().alias("kept"),
                                 rule.alias("rule"))
