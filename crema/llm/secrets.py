"""Secrets in texts: known forms, and strings that look random.

Known forms are found by patterns. Beyond them, every long string is judged by two
character Markov models, one of random strings and one of ordinary identifiers: the
models give each pair of neighbouring letters or digits a log-likelihood ratio, and a string
is reported if its sum is over a margin, which grows with the string. Signs such as ``/``,
``-`` and ``_`` part a string into words, and pairs with them don't count, so paths, addresses, compounds
and ruled lines are judged by their words alone. Both models are learnt from labelled strings
(:func:`train`), for which :func:`samples` takes random strings of common alphabets and the
words of some documents. As other texts use other words, a pair that is rare in the samples
gets its chance largely from how small letters, capitals and digits follow each other.

Everything is made of SQL functions. Positions count code points; a null text is empty.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that must have a least length, that length, and a quick test that each match passes.
KNOWN = (
    ("assign", ASSIGNED, 2, 12, r"(?i)(pass|secret|token|api)[a-z_]*[\"']?\x20*[:=]"),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, None),
    ("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
)
RANDOM = "random"
#: Characters of a string that the models judge, at least.
LEAST = 12
_LONG_STRING = rf"[A-Za-z0-9+/_=-]{{{LEAST},}}"

#: Capitals, small letters and digits.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789")
ALPHABET = "".join(CLASSES)
#: Documents whose words stand for ordinary identifiers, at most; those with the smallest hash of their id.
SAMPLE_DOCUMENTS = 5_000
#: Random strings made for each alphabet.
RANDOM_STRINGS = 5_000
#: Share of a pair's chance that comes from the classes of its characters alone.
BACKING = 0.6
#: A string is reported if random is e to this power times as likely as ordinary, and again by each further character.
MARGIN, MARGIN_PER_CHARACTER = 5.0, 0.1

_SPANS = "array<struct<start:int,kind:int,end:int,text:string>>"


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of a pattern's matches whose group is long enough.

    The texts between matches and the matches themselves add up to the positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    parts = parts.cast("array<struct<gap:string,found:string,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("text"))
        grown = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span).cast(_SPANS)))
        return F.struct(end.alias("at"), grown.otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, step)["spans"]


def known_secrets(text: Column) -> Column:
    """Spans of known forms by start, then kind; only texts that pass the quick test are searched."""
    nothing = F.array().cast(_SPANS)
    found = [F.when(F.contains(text, F.lit("AKIA")) if test is None else text.rlike(test),
                    _matches(text, pattern, kind, group, least)).otherwise(nothing)
             for kind, (_, pattern, group, least, test) in enumerate(KNOWN)]
    return F.array_sort(F.concat(*found))


def samples(docs: DataFrame, most: int = SAMPLE_DOCUMENTS, strings: int = RANDOM_STRINGS) -> DataFrame:
    """Labelled strings, ``text`` and ``random``: made random ones, and words of up to ``most`` documents.

    Words come as written and joined as in identifiers. Those that could be secrets
    themselves (long and with digits) are left out.
    """
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    text = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    word = F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=.-]{4,}"), F.lit(0))).alias("text")
    words = text.select(word).where(~(F.col("text").rlike("[0-9]") & (F.length("text") >= 12))).distinct()
    # Identifiers join words, some with a number: camelCase, CamelCase, CONSTANT_CASE, name2; times have a T between numbers.
    number = F.pmod(F.hash("text"), F.lit(100)).cast("string")
    styles = F.array("text", F.concat("text", F.initcap("text"), F.initcap("text")), F.upper("text"),
                     F.concat(F.upper(F.substring("text", 1, 3)), F.initcap("text")),
                     F.concat("text", number), F.concat(number, F.lit("T"), number))
    words = words.select(F.explode(styles).alias("text"))
    digest = F.sha2(F.col("id").cast("string"), 512)
    alphabets = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)),
                        F.translate(F.base64(F.unhex(digest)), "+/=\r\n", "-_"))
    made = docs.sparkSession.range(strings).select(F.explode(alphabets).alias("text"))
    return made.withColumn("random", F.lit(True)).union(words.withColumn("random", F.lit(False)))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters of the alphabet, random over ordinary.

    The result has one value for each pair, so its size does not depend on the samples.
    """
    size = len(ALPHABET)
    place = F.sequence(F.lit(1), F.length("text") - 1)
    pairs = (labelled.where(F.length("text") > 1).select("random", F.explode(F.transform(place, lambda i: F.substring(
        F.col("text"), i, F.lit(2)))).alias("pair"))
        .select("random", F.instr(F.lit(ALPHABET), F.substring("pair", 1, 1)).alias("a"),
                F.instr(F.lit(ALPHABET), F.substring("pair", 2, 1)).alias("b")).where("a > 0 AND b > 0"))
    places = range(1, size + 1)
    found = pairs.groupBy("a", "b").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no")).collect()

    kind = [k for k, letters in enumerate(CLASSES) for _ in letters]

    def chances(counts: dict[tuple[int, int], int]) -> list[float]:
        after = {a: sum(counts.get((a, b), 0) for b in places) for a in places}
        follows = [[1.0] * len(CLASSES) for _ in CLASSES]
        for (a, b), n in counts.items():
            follows[kind[a - 1]][kind[b - 1]] += n
        # All characters of a class are taken as equally frequent, whatever the samples prefer.
        backing = {(x, y): follows[x][y] / sum(follows[x]) / len(CLASSES[y]) for x in range(3) for y in range(3)}
        return [BACKING * backing[kind[a - 1], kind[b - 1]] + (1 - BACKING) * (
            counts.get((a, b), 0) / after[a] if after[a] else backing[kind[a - 1], kind[b - 1]]) for a in places for b in places]

    random, ordinary = (chances({(r.a, r.b): r[kind] for r in found}) for kind in ("yes", "no"))
    return [log(x) - log(y) for x, y in zip(random, ordinary)]


def log_ratio(text: Column, model: list[float]) -> Column:
    """How much likelier a string is random than ordinary (natural logarithm); one pass over its characters."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")

    def add(state: Column, character: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), character)
        pair = F.element_at(table, F.greatest((state["last"] - 1) * len(ALPHABET) + code, F.lit(1)))
        return F.struct((state["sum"] + F.when((state["last"] > 0) & (code > 0), pair).otherwise(0.0)).alias("sum"), code.alias("last"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    return F.aggregate(F.split(text, ""), start, add)["sum"]


def find_secrets(docs: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``known`` and ``found`` (in place of columns of these names): spans of known forms, and all spans, by start.

    A string that looks random is added where no known form lies in it.
    """
    text = F.coalesce("text", F.lit(""))
    searched = docs.withColumn("known", known_secrets(text))
    strings = F.when(text.rlike(_LONG_STRING), _matches(text, _LONG_STRING, len(KNOWN), 0, LEAST)).otherwise(F.array().cast(_SPANS))

    def reported(s: Column) -> Column:
        known = F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return ~known & (log_ratio(s["text"], model) > margin + MARGIN_PER_CHARACTER * F.length(s["text"]))

    more = F.filter(strings, reported)
    return searched.withColumn("found", F.array_sort(F.concat("known", more)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k[0]) for k in KNOWN), F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: list[float], placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping ones give one placeholder."""
    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(placeholder)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.otherwise(state["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate("found", begin, step, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    cleaned = F.when(F.size("found") > 0, whole).otherwise(F.col("text"))
    searched = find_secrets(docs.select(F.struct("*").alias("doc"), "text"), model)
    return searched.select(*(cleaned.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
