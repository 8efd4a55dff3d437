"""Find personal data by letting weak labelers vote, with DataFrame functions only.

1. Exact patterns with their checks (digits per number, check sum, parts of an address)
   give the base spans, which always stay. Tighter patterns propose more, such as two card
   numbers side by side, which the exact pattern reads as one long number and drops.
2. Labelers vote on each proposal: its checks, lists of known endings and prefixes, the
   words before it, and what touches it. A labeler may abstain.
3. Expectation-maximisation over the counts of vote patterns estimates how reliable each
   labeler is, and from that how likely each pattern of votes marks a true span.
4. These likelihoods train the final classifier (naive Bayes over votes and shape), which
   decides on every proposal. Only counts of patterns, whose number is fixed, leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from .tables import stored

KINDS = ["email", "ip", "card", "phone"]
LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
#: Kind and pattern. Quantifiers that never give back keep long runs of one character linear.
BASE = [
    ("email", LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
]
PROPOSED = [
    ("email", LOCAL + r" ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++"),
    ("card", r"(?<![0-9])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])"),
    ("phone", r"(?<![0-9A-Za-z])(?:\+?[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"),
]
PATTERNS = BASE + PROPOSED
BEFORE, AFTER = 40, 1
ENDINGS = ["com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "dev", "app", "online", "shop"]
CUES = {
    "email": r"(?i)\b(?:e-?mails?|mail|contact|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|ipv4|host|server|address|adresse|dirección)\b",
    "card": r"(?i)\b(?:cards?|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|call|fax|mobile|cell)\b",
}
OTHER_CUES = r"(?i)\b(?:order|invoice|isbn|issn|version|ticket|token|sku|serial|id|no|nr)\b\W*$"
LABELERS = ["checks", "lists", "context", "contact"]
#: How a labeler votes on true and on false spans, before any data is seen: (yes, no), the rest abstains.
PRIORS = {"checks": ((0.98, 0.01), (0.1, 0.89)), "lists": ((0.8, 0.1), (0.4, 0.5)),
          "context": ((0.2, 0.05), (0.05, 0.2)), "contact": ((0.8, 0.1), (0.5, 0.4))}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, number: int) -> Column:
    """A pattern's matches in order, each with the characters since the one before it."""
    def cut(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return _bound(gaps, lambda g: F.transform(found, lambda x, i: F.struct(
            F.lit(number).alias("pattern"), i.alias("i"), F.char_length(F.get(g, i)).alias("gap"), x.alias("found"),
            F.right(F.get(g, i), F.lit(BEFORE)).alias("before"), F.left(F.get(g, i + 1), F.lit(AFTER)).alias("after"))))
    none = F.array().cast("array<struct<pattern: int, i: int, gap: int, found: string, before: string, after: string>>")
    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, cut(found)).otherwise(none))


def luhn(digits: Column) -> Column:
    """Whether the check sum of a card number holds."""
    def worth(d: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: worth(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _checked(spans: DataFrame) -> DataFrame:
    """Whether each find passes the checks of its kind."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    n = F.length(digits)
    small = F.col("found").rlike(r"^(?:0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?(?:\.|$)){4}$")
    valid = (F.when(F.col("kind") == "email", F.lit(True)).when(F.col("kind") == "ip", small)
             .when(F.col("kind") == "card", F.when(n.between(F.when(F.col("base"), 16).otherwise(15), 19), luhn(digits)).otherwise(False))
             .otherwise(n.between(8, 15)))
    return spans.withColumn("digits", digits).withColumn("valid", valid)


def _votes(spans: DataFrame) -> DataFrame:
    """Each labeler's vote, 1, 0 or - where it abstains, and the span's shape."""
    kind, digits = F.col("kind"), F.col("digits")
    ending = F.lower(F.regexp_extract("found", r"([A-Za-z0-9-]+)[)\]]?$", 1))
    first = F.regexp_extract("found", "^[0-9]{1,3}", 0).try_cast("int")
    listed = (F.when(kind == "email", ending.isin(ENDINGS) | ending.rlike("^[a-z]{2}$")).when(kind == "ip", first.between(1, 223))
              .when(kind == "card", digits.rlike("^(?:4|5[1-5]|2[2-7]|3[4-7]|6)")).when(F.col("found").startswith("+"), digits.rlike("^[1-9]")))
    own = F.lit(False)
    for name, cue in CUES.items():
        own = F.when(kind == name, F.col("before").rlike(cue)).otherwise(own)
    context = F.when(own, True).when(F.col("before").rlike(OTHER_CUES), False)
    apart = ~(F.col("before").rlike(r"[\p{L}\p{N}=_/\"']$") | F.col("after").rlike(r"^[\p{L}\p{N}=_/\"']"))
    vote = lambda c: F.when(c, "1").when(~c, "0").otherwise("-")
    votes = F.concat(*map(vote, (F.col("valid"), listed, context, apart)))
    shape = F.array(F.least(F.length("digits"), F.lit(20)).cast("string"), F.regexp_extract("found", "[^0-9A-Za-z]", 0),
                    F.col("found").rlike("[A-Za-z]").cast("string"))
    return spans.withColumn("votes", votes).withColumn("shape", shape)


def reliabilities(counts: dict[tuple[str, str], int], rounds: int = 50) -> tuple[dict, dict]:
    """How likely spans are true for each (kind, votes), and how each labeler votes on true and false ones.

    What is known beforehand weighs as much as all the data, so that labelers that err
    together can't outvote a check sum."""
    weight = max(1, sum(counts.values()))
    prior = {(j, truth): dict(zip("10-", (yes, no, 1 - yes - no))) for j, name in enumerate(LABELERS) for truth, (yes, no) in zip((True, False), PRIORS[name])}
    rate, share = prior, defaultdict(lambda: 0.5)
    for _ in range(rounds):
        likely = {}
        for kind, votes in counts:
            odds = math.log(share[kind] / (1 - share[kind])) + sum(math.log(rate[j, True][v] / rate[j, False][v]) for j, v in enumerate(votes))
            likely[kind, votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
        seen = {key: {v: p * weight for v, p in row.items()} for key, row in prior.items()}
        of_kind = defaultdict(lambda: [1.0, 1.0])
        for (kind, votes), n in counts.items():
            p = likely[kind, votes]
            of_kind[kind][0] += n * p
            of_kind[kind][1] += n * (1 - p)
            for j, v in enumerate(votes):
                seen[j, True][v] += n * p
                seen[j, False][v] += n * (1 - p)
        share = defaultdict(lambda: 0.5, {k: a / (a + b) for k, (a, b) in of_kind.items()})
        rate = {key: {v: n / sum(row.values()) for v, n in row.items()} for key, row in seen.items()}
    return likely, {(LABELERS[j], truth): row for (j, truth), row in rate.items()}


def train(patterns: list[Row]) -> dict[str, float]:
    """Log odds that each feature of a kind adds, from counts by kind, votes and shape."""
    counts = defaultdict(int)
    for r in patterns:
        counts[r.kind, r.votes] += r["count"]
    likely, _ = reliabilities(counts)
    seen, of_kind = defaultdict(lambda: [0.5, 0.5]), defaultdict(lambda: [1.0, 1.0])
    for r in patterns:
        p = likely[r.kind, r.votes]
        for held in (of_kind[r.kind], *(seen[f"{r.kind} {i} {v}"] for i, v in enumerate([*r.votes, *r.shape]))):
            held[0] += r["count"] * p
            held[1] += r["count"] * (1 - p)
    weights = {kind: math.log(a / b) for kind, (a, b) in of_kind.items()}
    for feature, (a, b) in seen.items():
        yes, no = of_kind[feature.split(" ", 1)[0]]
        weights[feature] = math.log(a / yes) - math.log(b / no)
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's personal data: doc, and ``spans`` (kind, start, end, base), by kind and start.

    Kinds are email, ip, card and phone; places count characters, the end exclusive.
    ``base`` spans match the exact pattern of their kind and its checks. Others were proposed and
    found likely; they never overlap a base span or an earlier one of their own sort. Null and
    empty texts have no spans. Every row is judged alone and kept, repeated ids included.
    """
    text = F.col("text")
    found = F.concat(*(_matches(text, pattern, i) for i, (_, pattern) in enumerate(PATTERNS)))
    texts = stored(docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .select("doc", F.monotonically_increasing_id().alias("row"), found.alias("finds")), "finds")
    kinds = F.array(*(F.lit(kind) for kind, _ in PATTERNS))
    in_order = Window.partitionBy("row", "pattern").orderBy("i")
    finds = (
        texts.where(F.size("finds") > 0).select("row", F.inline("finds"))
        .withColumn("end", F.sum(F.col("gap") + F.char_length("found")).over(in_order))
        .withColumn("start", F.col("end") - F.char_length("found"))
        .withColumn("kind", F.get(kinds, F.col("pattern"))).withColumn("base", F.col("pattern") < len(BASE))
    )
    by_start = Window.partitionBy("row").orderBy("start", F.desc("base"), "end", "pattern")
    sure = _checked(finds).where(F.col("valid") | ~F.col("base"))
    ends = F.max(F.when(F.col("base"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(ends, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    spans = stored(_votes(sure.withColumn("free", free).where(F.col("base") | F.col("free"))).select("row", "kind", "start", "end", "base", "votes", "shape"), "spans")

    # as many patterns at most as there are kinds, votes and shapes, whatever the number of texts
    weights = train(spans.groupBy("kind", "votes", "shape").count().collect())
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map(F.lit(""), F.lit(0.0))
    features = F.concat(F.filter(F.split("votes", ""), lambda v: v != ""), "shape")
    odds = F.aggregate(F.transform(features, lambda v, i: F.coalesce(F.element_at(known, F.concat_ws(" ", "kind", i.cast("string"), v)), F.lit(0.0))),
                       F.coalesce(F.element_at(known, F.col("kind")), F.lit(0.0)), lambda a, b: a + b)
    likely = spans.withColumn("odds", odds).where(F.col("base") | (F.col("odds") > 0))
    earlier = F.max(F.when(~F.col("base"), F.col("end"))).over(Window.partitionBy("row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1))
    kept = likely.withColumn("earlier", earlier).where(F.col("base") | F.col("earlier").isNull() | (F.col("earlier") <= F.col("start")))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "base"))).alias("spans"))
    spans_of = F.transform(F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)), lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "base"))))
    return texts.select("doc", "row").join(listed, "row", "left").select("doc", spans_of.alias("spans"))
