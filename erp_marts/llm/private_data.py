"""Spans of personal data and secrets in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers are found
by their form and checked (address parts, check digit, number of digits).  Further spans
have no sure form: access tokens and keys, account numbers, passwords and people's names.
Weak labelers vote on each candidate: patterns for its form and characters, word lists of
names and token prefixes, and the words and marks around it.  Expectation maximisation
estimates each labeler's reliability from their agreement, and a logistic classifier
trained on the resulting labels decides, for each kind on its own.  Both see only the
counts of the few dozen possible vote patterns, which cover all candidates.

Results for odd input: a NULL text has no spans; repeated rows get the same spans; a text
without candidates leaves the models alone; other columns are ignored.  Positions are code
points, with the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erp_marts.llm.storage import stored

#: Common first and family names of several languages, and what goes before names.
FIRST_NAMES = (
    "Ahmed|Aisha|Alexander|Alice|Andrew|Andrea|Angela|Anna|Anne|Anthony|Barbara|Carlos|Carmen|Catherine|Charles|"
    "Christine|Christopher|Claire|Claudia|Daniel|David|Deborah|Diego|Dmitri|Edward|Elena|Elizabeth|Emily|Emma|Eric|"
    "Fatima|Fernando|Francesco|Frank|Friedrich|George|Giulia|Giuseppe|Hannah|Hans|Helen|Henry|Ibrahim|Isabel|Ivan|"
    "Jacques|James|Jean|Jennifer|Jessica|John|Jonathan|Joseph|Juan|Julia|Karen|Katharina|Kevin|Klaus|Laura|Linda|"
    "Lisa|Louise|Lucas|Luis|Margaret|Maria|Marie|Mark|Martin|Mary|Matthew|Michael|Michelle|Miguel|Mohammed|Monika|"
    "Nancy|Natalia|Nicolas|Olga|Oliver|Pablo|Patricia|Paul|Peter|Philippe|Pierre|Rachel|Richard|Robert|Sandra|Sarah|"
    "Sergei|Sofia|Sophie|Stefan|Stephen|Steven|Susan|Thomas|Ursula|Victoria|William|Wolfgang|Yusuf").split("|")
FAMILY_NAMES = (
    "Ali|Anderson|Bauer|Becker|Bernard|Brown|Clark|Davis|Dubois|Durand|Fernandez|Ferrari|Fischer|Garcia|Gonzalez|"
    "Harris|Hernandez|Hoffmann|Hussain|Ivanov|Jackson|Johnson|Jones|Khan|Kim|Kowalski|Laurent|Lee|Lewis|Lopez|Martin|"
    "Martinez|Meyer|Miller|Moore|Moreau|Mueller|Nguyen|Patel|Perez|Petrov|Petit|Popov|Ramirez|Robinson|Rodriguez|"
    "Rossi|Russo|Sanchez|Schmidt|Schneider|Schulz|Singh|Smith|Taylor|Thomas|Thompson|Torres|Wagner|Walker|Weber|"
    "White|Williams|Wilson|Wright|Young").split("|")

#: Patterns of each kind, in the order in which spans are listed.  Lookbehinds and
#: possessive quantifiers only keep long runs of one character linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+",
    "account": r"(?<![A-Za-z0-9+.])[0-9](?:[ .-]?[0-9]){8,}+(?![A-Za-z])",
    "password": r"""(?<=[=:\s"'])(?<=(?i:password|passwd|passphrase|pwd)\s?[=:]\s?["']?)[^\s"',;]{4,19}+(?![^\s"',;])""",
    "person": rf"(?=[A-Z])(?<![\p{{L}}'-])(?:{'|'.join(FIRST_NAMES)})(?: \p{{Lu}}[\p{{L}}'-]++){{1,3}}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Words before a value that speak for private data, by kind.
CUES = {
    "secret": "token|key|secret|password|passwd|passphrase|pwd|bearer|auth|authorization|credentials|cookie|session|id",
    "account": "account|acct|iban|konto|compte|cuenta|phone|tel|mobile|call|fax|card|passport|ssn|tax|insurance|patient|id",
    "password": "user|username|login|email|account|root|admin|my|your",
    "person": "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|name|contact|dear|from|regards|signed|patient|customer|by|called|attn",
}

#: What each kind looks like when a form or list speaks for it.  Tokens of well-known issuers
#: have prefixes, and hashes as well as keys have fixed lengths.
FORMS = {
    "secret": r"^(?:sk|pk|rk|ghp|gho|xoxb|xoxp|glpat|AKIA|AIza|eyJ)[A-Za-z0-9_-]+$"
              r"|^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$",
    "account": r"^(?:[0-9]{9,12}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9]{4} ){3,}[0-9]{1,4})$",
    "password": r"[0-9!#$%&*+?@^_~-]",
    "person": rf" (?:{'|'.join(FAMILY_NAMES)})$",
}

#: Characters kept on either side of a span.
CONTEXT = 24

_VOTES = ("formed", "mixed", "varied", "cued", "set_off")


def _candidates(docs: DataFrame) -> DataFrame:
    """Every pattern match in the different texts, with its place and what is around it."""
    text = F.coalesce("text", F.lit(""))
    needed = {"email": text.contains("@"), "phone": text.contains("+"), "password": text.rlike("(?i)passw|passphrase|pwd")}
    found = []
    for kind, pattern in PATTERNS.items():
        pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                          F.split(text, pattern, -1).alias("p"))
        if kind in needed:
            pieces = F.when(needed[kind], pieces)
        spans = F.transform(F.array(pieces), lambda x: F.transform(x.m, lambda m, i: F.struct(
            i.alias("i"), m.alias("value"), F.length(x.p[i]).alias("gap"),
            F.right(x.p[i], F.lit(CONTEXT)).alias("before"),
            F.left(x.p[i + 1], F.lit(2)).alias("after"))))[0]
        found.append(F.struct(F.lit(kind).alias("kind"), spans.alias("spans")))
    rows = (docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array(*found)).alias("k"))
            .select("text_key", "k.kind", F.explode("k.spans").alias("s"))
            .groupBy("text_key", "kind", "s.i").agg(F.first("s").alias("s")))
    so_far = Window.partitionBy("text_key", "kind").orderBy("i")
    end = F.sum(F.col("s.gap") + F.length("s.value")).over(so_far)
    return rows.select("text_key", "kind", "s.value", "s.before", "s.after", "i",
                       (end - F.length("s.value")).alias("start"), end.alias("end"))


def _valid() -> Column:
    """Whether a match of a base kind stands."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    number = F.length(digits)
    luhn = F.expr("""
        transform(array(reverse(regexp_replace(value, '[^0-9]', ''))), d ->
          aggregate(sequence(1, length(d)), 0, (a, i) ->
            a + CASE WHEN i % 2 = 1 THEN cast(substr(d, i, 1) as int)
                     ELSE cast(substr(d, i, 1) as int) * 2
                          - CASE WHEN substr(d, i, 1) > '4' THEN 9 ELSE 0 END END))[0] % 10 = 0""")
    parts = F.expr("forall(split(value, '[.]'), p -> coalesce(try_cast(p as int) <= 255, false))")
    return (F.when(F.col("kind") == "ip", parts)
            .when(F.col("kind") == "card", F.when(number.between(12, 19), luhn).otherwise(False))
            .when(F.col("kind") == "phone", number.between(9, 15)).otherwise(True))


def _with_votes(spans: DataFrame) -> DataFrame:
    """One column of 0 or 1 for each labeler."""
    vote = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    by_kind = lambda conditions: F.coalesce(*[F.when(F.col("kind") == kind, c) for kind, c in conditions.items()])
    cue = {kind: before.rlike(rf"(?i)\b(?:{words})\b[^\n]{{0,12}}$") for kind, words in CUES.items()}
    mixed = {
        "secret": value.rlike("[0-9].*[A-Za-z].*[0-9]"),
        "account": F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 18),
        "password": value.rlike("[A-Za-z]") & value.rlike("[^A-Za-z]"),
        "person": F.size(F.split(value, " ")).between(2, 3),
    }
    return (spans
            .withColumn("formed", vote(by_kind({kind: value.rlike(form) for kind, form in FORMS.items()})))
            .withColumn("mixed", vote(by_kind(mixed)))
            .withColumn("varied", vote(F.size(F.array_distinct(F.split(value, ""))) >= 7))
            .withColumn("cued", vote(by_kind(cue)))
            .withColumn("set_off", vote(before.rlike(r"[=:]\s*[\"']?$") | after.rlike("^[\"'<(,]"))))


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates with each vote pattern are private, by expectation maximisation.

    A labeler has one rate of votes on private spans and one on others; it starts as right
    in four of five cases.
    """
    width = len(next(iter(patterns), ()))
    rates = [[0.2] * width, [0.8] * width]
    share = 0.5
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = [part * math.prod(r if v else 1 - r for v, r in zip(votes, rate, strict=True))
                    for part, rate in zip((1 - share, share), rates, strict=True)]
            posterior[votes] = odds[1] / sum(odds)
        for side in (0, 1):
            weight = {v: n * (posterior[v] if side else 1 - posterior[v]) for v, n in patterns.items()}
            whole = sum(weight.values())
            rates[side] = [(sum(w for v, w in weight.items() if v[i]) + 1) / (whole + 2) for i in range(width)]
            if side:
                share = (whole + 1) / (sum(patterns.values()) + 2)
    return posterior


def classifier(patterns: dict[tuple[int, ...], int], posterior: dict[tuple[int, ...], float],
               steps: int = 500) -> list[float]:
    """Logistic weights (the last is the constant) that reproduce the posteriors."""
    width = len(next(iter(patterns), ()))
    weights = [0.0] * (width + 1)
    whole = sum(patterns.values())
    for _ in range(steps):
        slope = [0.0] * (width + 1)
        for votes, number in patterns.items():
            inputs = (*votes, 1)
            guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs, strict=True))))
            for i, x in enumerate(inputs):
                slope[i] += number / whole * (posterior[votes] - guess) * x
        weights = [w + 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def private_spans(docs: DataFrame) -> DataFrame:
    """``text_key`` (hash of the text), ``kind``, ``start`` and ``end`` of every span."""
    spans = stored(_candidates(docs).where(_valid()), "spans")
    base = F.col("kind").isin(*BASE_KINDS)
    by_start = Window.partitionBy("text_key").orderBy("start", "end")
    before = F.max(F.when(base, F.col("end"))).over(by_start)
    after = F.min(F.when(base, F.col("start"))).over(
        by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    free = ~(F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False)))
    more = stored(_with_votes(spans.withColumn("free", free).where(~base & F.col("free"))), "votes")
    chosen = F.lit(False)
    for kind in (k for k in PATTERNS if k not in BASE_KINDS):
        own = more.where(F.col("kind") == kind)
        patterns = {tuple(row[v] for v in _VOTES): row["count"] for row in own.groupBy(*_VOTES).count().collect()}
        if patterns:
            *weights, constant = classifier(patterns, reliabilities(patterns))
            score = sum((F.col(v) * w for v, w in zip(_VOTES, weights, strict=True)), F.lit(constant))
            chosen = chosen | ((F.col("kind") == kind) & (score > 0))
    columns = ["text_key", "kind", "start", "end"]
    return spans.where(base).select(*columns).union(more.where(chosen).select(*columns))


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per document with the number of spans by kind and their places."""
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    base = F.col("kind").isin(*BASE_KINDS)
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("text"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s.text), ",")
    # Stored before the join, which then can split the rows of a text with very many copies.
    found = stored(private_spans(docs).groupBy("text_key").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE_KINDS],
        listed(F.collect_list(F.when(base, span))).alias("base"), listed(F.collect_list(span)).alias("spans")),
                   "found")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in all documents."""
    return find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
