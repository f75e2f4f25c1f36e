"""Personal data in documents: labelers that vote, weighed without labelled examples.

Well-formed email addresses, network addresses, card and phone numbers are
always reported.  Five labelers vote on looser candidates: how the span is
written, lists of dialling codes and domains, its length, words around it, and
names of people before it.  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is; the resulting probabilities
train a span classifier (naive Bayes over a span's shape and context) that
decides on the loose candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spans import SPAN, count_kind, listed, matches
from tickwise.sinks.tables import materialize

#: Possessive parts and look-behinds only save work; matches are those of the plain expressions.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers of 7 to 19 digits in groups, and addresses with the at sign or dots spelt out.
LOOSE_PATTERNS = {
    "number": r"(?<![\w+.-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![\w])",
    "spelt_email": r"(?i)(?<![\w.+-])[a-z0-9._+-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)++",
}
#: Characters before and after a span that count as its context.
CONTEXT = 40
AFTER = 12
PERSONAL_WORDS = (r"(?i)\b(?:tel|telephone|telefon|phone|mobile|cell|handy|call|ring|text|sms|whatsapp|fax|contact|reach|mail|e-?mail|write|"
                  r"card|visa|mastercard|account|iban|ssn|passport)\b")
OTHER_WORDS = (r"(?i)\b(?:version|build|released?|isbn|issn|doi|hash|token|serial|order|invoice|ticket|sku|part|page|price|total|sum|population|"
               r"copyright|license|id|timestamp|date|rfc|patent)\b")
#: What follows amounts, not telephone numbers.
UNITS = r"(?i)^\x20?(?:%|°|€|\$|£|usd|eur|gbp|dollars?|euros?|km|kg|mb|gb|bytes?|ms|seconds?|people|items|units)(?![a-z])"
#: Common given names, and titles, of people whom a number or address may belong to.
NAMES = (r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\b\.?|Ahmed|Alice|Ana|Andrea|Anna|Anne|Antonio|Ben|Carlos|Carmen|Chen|Clara|Daniel|David|Elena|"
         r"Emily|Emma|Eva|Fatima|Francesco|George|Hans|Ivan|James|Jan|Jane|Jean|John|Jose|Julia|Karen|Laura|Li|Linda|Lisa|Luca|Lucas|Luis|Maria|"
         r"Marie|Mark|Martin|Mary|Michael|Mohammed|Olga|Olivia|Paul|Peter|Pierre|Robert|Sarah|Sofia|Thomas|Wei|William)\b")
#: Telephone numbers by their first digits: 00 and a country code, a trunk zero and an area code, or North American area and exchange codes.
PHONE_PREFIXES = (r"^(?:00(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|35|37|38|42|50|59|6[7-9]|8[0578]|9[679])[0-9])[0-9]{7,}"
                  r"|0[1-9][0-9]{7,10}|1?[2-9][0-8][0-9][2-9][0-9]{6})$")
#: Top-level domains that addresses of people usually end in.
DOMAINS = (r"(?i)(?:com|org|net|edu|gov|info|io|dev|me|eu|uk|de|fr|es|it|nl|be|at|ch|pl|pt|se|no|dk|fi|ie|cz|gr|hu|ro|ru|ua|tr|us|ca|mx|br|ar|cl|"
           r"au|nz|jp|kr|cn|hk|tw|sg|in|pk|za|ng|ke|eg|il|ae|example)$")
#: Groups as telephone numbers are written; amounts with groups of thousands; dates.
PHONE_SHAPE = r"^\(?[0-9]{2,5}\)?[\x20.-]{1,2}[0-9]{2,4}(?:[\x20.-][0-9]{2,8}){0,3}$"
AMOUNT_SHAPE = r"^[0-9]{1,3}(?:[\x20.][0-9]{3}){2,}$"
DATE_SHAPE = r"^(?:(?:19|20)[0-9]{2}[\x20.-]?(?:0[1-9]|1[0-2])[\x20.-]?(?:[0-2][0-9]|3[01])|[0-3]?[0-9][.-][01]?[0-9][.-](?:19|20)[0-9]{2})(?:[\x20.-]|$)"
#: How labelers vote on personal data and on other spans before any span is seen, and how many votes that is worth.
PRIOR = {"+": (0.10, 0.60), "-": (0.40, 0.05), "0": (0.50, 0.35)}
PRIOR_VOTES = 10.0
#: Spans of either class that the classifier assumes to have seen with every feature.
SMOOTHING = 0.05
#: Probability from which a loose candidate is reported.
ACCEPT = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i):
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
        return d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str):
    """The check that matches of ``kind`` must pass, as a function of a span."""
    def check(span: Column) -> Column:
        digits, value = _digits(span["value"]), span["value"]
        if kind == "ip":
            return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
        if kind == "card":
            return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return check


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, base, loose``: certain spans, and candidates with ``votes`` and ``shape`` that overlap none of them."""
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("numeric", F.col("text").rlike("[0-9]"))
    none = F.array().cast(SPAN)
    gates = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")) & F.col("numeric"),
             "spelt_email": F.lower("text").rlike(r"[\[(]at[\])]")}
    for rank, (kind, pattern) in enumerate({**BASE_PATTERNS, **LOOSE_PATTERNS}.items()):
        found = F.when(gates.get(kind, F.col("numeric")) & F.col("text").rlike(pattern), matches(F.col("text"), pattern, kind, rank))
        rows = rows.withColumn(kind, F.coalesce(found, none))
    base = F.concat(*[F.filter(k, _valid(k)) for k in BASE_PATTERNS])
    rows = rows.select("doc_id", "text", base.alias("base"), F.concat(*LOOSE_PATTERNS).alias("candidates"))
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))

    def described(c):
        start = F.greatest(F.lit(0), c["start"] - CONTEXT)
        context = F.substring(F.col("text"), start + 1, c["start"] - start)
        follows = F.substring(F.col("text"), c["end"] + 1, F.lit(AFTER))
        digits, value = _digits(c["value"]), c["value"]
        length = F.length(F.regexp_replace(digits, "^00", ""))
        spelt = c["kind"] == "spelt_email"
        vote = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
        grouped = value.rlike(r"[0-9][\x20().-]+[0-9]")
        dated = value.rlike(DATE_SHAPE)
        form = F.when(spelt, vote(value.rlike(r"(?i)[\[(]dot[\])]"), F.lit(False))).otherwise(
            vote(value.rlike(PHONE_SHAPE) & ~value.rlike(AMOUNT_SHAPE) & ~dated, ~grouped | dated))
        known = vote(F.when(spelt, value.rlike(DOMAINS)).otherwise(digits.rlike(PHONE_PREFIXES) & ~dated), spelt | dated)
        size = F.when(spelt, "0").otherwise(vote(length.between(9, 12), length > 12))
        words = vote(context.rlike(PERSONAL_WORDS) & ~context.rlike(OTHER_WORDS), context.rlike(OTHER_WORDS) | follows.rlike(UNITS))
        named = vote(context.rlike(NAMES), F.lit(False))
        votes = F.concat(form, known, size, words, named)
        shape = F.concat_ws("|", c["kind"], length, form, known, words, named)
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), c["rank"].alias("rank"),
                        votes.alias("votes"), shape.alias("shape"))

    return rows.select("doc_id", "base", F.transform(free, described).alias("loose"))


def labeler_posteriors(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that spans with each pattern of votes (``+``, ``-`` or ``0`` per labeler) are personal data.

    Expectation-maximisation with one reliability table per labeler.  All start
    from ``PRIOR``, which decides while spans are few; many spans outweigh it.
    """
    labelers = range(max(map(len, counts), default=0))
    table = {(i, c, v): PRIOR[v][c] for i in labelers for c in (0, 1) for v in PRIOR}
    share, belief = [0.5, 0.5], {}
    for _ in range(rounds):
        for p in counts:
            belief[p] = _chance(math.log(share[1] / share[0]) + sum(math.log(table[i, 1, v] / table[i, 0, v]) for i, v in enumerate(p)))
        mass = [sum(n * (belief[p] if c else 1 - belief[p]) for p, n in counts.items()) for c in (0, 1)]
        share = [(m + PRIOR_VOTES) / (sum(mass) + 2 * PRIOR_VOTES) for m in mass]
        for i, c, v in table:
            agree = sum(n * (belief[p] if c else 1 - belief[p]) for p, n in counts.items() if p[i] == v)
            table[i, c, v] = (agree + PRIOR_VOTES * PRIOR[v][c]) / (mass[c] + PRIOR_VOTES)
    return belief


def _chance(odds: float) -> float:
    """The probability with these logarithmic odds."""
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def shape_probabilities(rows: list[tuple[str, str, int]], belief: dict[str, float]) -> dict[str, float]:
    """Naive Bayes over the parts of a span's shape, from ``(shape, votes, count)`` and the labelers' beliefs."""
    total, parts = [SMOOTHING] * 2, {}
    for shape, votes, n in rows:
        for c, weight in enumerate((n * (1 - belief[votes]), n * belief[votes])):
            total[c] += weight
            for part in enumerate(shape.split("|")):
                parts.setdefault(part, [SMOOTHING] * 2)[c] += weight
    odds = lambda shape: math.log(total[1] / total[0]) + sum(
        math.log(parts[x][1] / total[1]) - math.log(parts[x][0] / total[0]) for x in enumerate(shape.split("|")))
    return {shape: _chance(odds(shape)) for shape, _, _ in rows}


def find_personal_data(docs: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists all finds as ``kind:start:end``, accepted loose candidates
    included; counts and digest cover the well-formed kinds.  Null and empty
    texts have none.  Rows that repeat a ``doc_id`` are each scanned; other
    columns are not read.
    """
    found = materialize(candidate_spans(docs), "personal_data")
    # At most 243 vote patterns and a few thousand shapes, whatever the number of documents.
    patterns = found.select(F.explode("loose").alias("s")).groupBy("s.shape", "s.votes").count().collect()
    counts: dict[str, int] = {}
    for r in patterns:
        counts[r["votes"]] = counts.get(r["votes"], 0) + r["count"]
    chances = shape_probabilities([(r["shape"], r["votes"], r["count"]) for r in patterns], labeler_posteriors(counts))
    accepted = sorted(shape for shape, p in chances.items() if p >= accept)
    added = F.filter("loose", lambda s: s["shape"].isin(accepted))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rank"].alias("rank")))
    return found.select("doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in BASE_PATTERNS],
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat(plain(F.col("base")), plain(added))).alias("spans"))
