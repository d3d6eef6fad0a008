"""Personal data: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers have exact patterns. Other runs
of letters and digits may be account numbers or secrets. Labelers (a pattern, a
gazetteer of words that announce such values, the punctuation around them) vote on each
run; expectation-maximisation estimates how far each labeler can be trusted from how
they agree, and the resulting soft labels train a classifier on the run's own shape,
which decides. Everything that touches text is a Spark expression.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import computed, documents, set_aside

# Kinds in the order in which spans that start together are listed. The patterns are
# possessive, so a long run of digits or letters is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?=(?:[0-9][ -]?){11}[0-9])[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
RUN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"
KINDS = ("email", "ip", "card", "phone", "secret")

# Words that announce a secret or an account, in lower case.
ANNOUNCERS = ("token", "key", "secret", "password", "passwd", "pin", "card", "account", "iban", "konto", "compte",
              "cuenta", "passport", "ssn", "id", "auth", "bearer")

VOTES = ("shape", "long", "announced", "set_apart")
TRAITS = ("digits_only", "hexadecimal", "length", "quoted")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the card checksum: every second one from the right counts double."""
    last = F.length(digits)
    worth = lambda i: F.substr(digits, last - i, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(F.sequence(F.lit(0), last - 1), F.lit(0), lambda acc, i: acc + worth(i) - F.when(
        worth(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(
            F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, hint: str, kind: int) -> Column:
    """``start, end, kind, found`` of every match, in characters; ``hint`` must occur for any match."""
    none = F.array().cast("array<struct<start:int,end:int,kind:int,found:string>>")
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    spans = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0))).alias("at"),
            F.when(p["found"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(p["gap"])).alias("start"),
                (acc["at"] + F.length(p["gap"]) + F.length(p["found"])).alias("end"),
                F.lit(kind).alias("kind"), p["found"].alias("found"))))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(hint), spans).otherwise(none)


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the spans of fixed kinds, and ``runs``, what the labelers judge.

    The text column is ``text``; a null text has no spans. A run that touches a base span
    is left out.
    """
    text = F.coalesce("text", F.lit(""))
    hints = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, "[0-9]"), "phone": (PHONE, r"\+[0-9]")}
    raw = computed(docs, **{f"_{k}": _matches(text, p, h, i) for i, (k, (p, h)) in enumerate(hints.items())},
                   _runs=_matches(text, RUN, "[0-9]", len(hints)))
    valid = [F.filter(f"_{k}", lambda s: _valid(k, s["found"])) for k in hints]
    spans = computed(raw, base=F.array_sort(F.concat(*valid), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])))
    free = F.filter("_runs", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    before = lambda r: F.substr(text, F.greatest(r["start"] - 23, F.lit(1)), F.least(r["start"], F.lit(24)))
    runs = F.transform(free, lambda r: F.struct(r.alias("span"), F.lower(before(r)).alias("before")))
    return computed(spans, runs=F.transform(runs, lambda r: _judged(r["span"], r["before"]))).drop(
        *[f"_{k}" for k in hints], "_runs")


def _judged(span: Column, before: Column) -> Column:
    """A run with its labelers' votes (yes or no) and the traits that the classifier sees."""
    found = span["found"]
    only_digits = ~found.rlike("[A-Za-z]")
    length = F.length(found)
    return F.struct(
        span.alias("span"),
        ((only_digits & length.between(12, 19)) | found.rlike("^[0-9a-fA-F]{32,}$")).alias("shape"),
        (length >= 15).alias("long"),
        before.rlike(r"\b(?:" + "|".join(ANNOUNCERS) + r")\b\W*$").alias("announced"),
        ((before == "") | before.rlike(r"[\s=:\"']$")).alias("set_apart"),
        only_digits.alias("digits_only"), found.rlike("^[0-9a-fA-F]+$").alias("hexadecimal"),
        F.least(F.floor(length / 4), F.lit(10)).cast("int").alias("length"), before.rlike("[\"']$").alias("quoted"))


def estimate_labelers(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability that a run is personal data, for each pattern of votes.

    Expectation-maximisation over how often each pattern occurs: the labelers' hit and
    false-alarm rates follow from the soft labels and the soft labels from the rates.
    The majority starts it.
    """
    soft = {v: (sum(v) + 0.5) / (len(v) + 1) for v in counts}
    for _ in range(rounds):
        yes = sum(n * soft[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        width = len(next(iter(counts), ()))
        hit = [(1 + sum(n * soft[v] for v, n in counts.items() if v[j])) / (2 + yes) for j in range(width)]
        alarm = [(1 + sum(n * (1 - soft[v]) for v, n in counts.items() if v[j])) / (2 + no) for j in range(width)]
        chance = lambda v, rates: prod(r if x else 1 - r for x, r in zip(v, rates))
        for v in soft:
            a, b = (yes + 1) * chance(v, hit), (no + 1) * chance(v, alarm)
            soft[v] = a / (a + b)
    return soft


Classifier = tuple[float, dict[str, dict[object, float]]]  # log odds: in general, and by trait and value


def fit_classifier(spans: DataFrame) -> Classifier:
    """Train the span classifier on the runs of all documents, counted by votes and traits."""
    rows = (spans.select(F.explode("runs").alias("run")).select("run.*").groupBy(*VOTES, *TRAITS)
            .agg(F.count(F.lit(1)).alias("n")).collect())
    counts: dict[tuple[bool, ...], int] = {}
    for r in rows:
        votes = tuple(r[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + r.n
    soft = estimate_labelers(counts)
    weigh = lambda chosen: [1 + sum(r.n * p for r in chosen for p in [soft[tuple(r[v] for v in VOTES)]]),
                            1 + sum(r.n * (1 - p) for r in chosen for p in [soft[tuple(r[v] for v in VOTES)]])]
    yes, no = weigh(rows)
    weights: dict[str, dict[object, float]] = {t: {} for t in TRAITS}
    for t in TRAITS:
        for value in sorted({r[t] for r in rows}):
            a, b = weigh([r for r in rows if r[t] == value])
            weights[t][value] = log(a / yes) - log(b / no)
    return log(yes / no), weights


def _personal(run: Column, model: Classifier) -> Column:
    odds = F.lit(model[0])
    for trait, weights in model[1].items():
        for value, weight in weights.items():
            odds += F.when(run[trait] == value, weight).otherwise(0.0)
    return odds > 0


def _all_spans(spans: DataFrame, model: Classifier) -> DataFrame:
    """``spans`` with ``found``: base spans and the runs that the classifier takes, in order."""
    added = F.transform(F.filter("runs", lambda r: _personal(r, model)), lambda r: r["span"])
    return computed(spans, found=F.array_sort(F.concat("base", added), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])))


def _written(spans: str) -> Column:
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def detect(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``found`` spans; see ``find_spans``."""
    return _all_spans(find_spans(docs), fit_classifier(find_spans(docs.select("text"))))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one replacement under the first one's kind. All other columns
    stay as they are.
    """
    rows, restore = set_aside(docs, "text")
    found = detect(rows)
    names = F.lit([f"[{k.upper()}]" for k in KINDS])
    clean = F.aggregate(
        "found", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(
                F.substr("text", acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"])))).alias("parts")),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substr("text", acc["at"] + 1)))
    text = F.when(F.size("found") > 0, clean).otherwise(F.col("text"))
    return restore(found, text=text)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the fixed kinds and all spans of every document."""
    found = detect(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(_written("base"), 256).alias("base_sha256"), _written("found").alias("spans"))
