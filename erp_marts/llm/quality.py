"""Rule-based quality filter for texts.

Every rule is a condition over a few measures of a text.  Before a run, the cost and
the rejection rate of each rule are estimated on a sample, and the rules are put in the
order of rejections per second of work.  A text is then judged by a chain that stops at
the first rule that rejects it, so costly measures are taken only of texts that the
cheap rules let pass.  The order affects speed alone, never the outcome.

Results for odd input: a NULL text counts as empty and fails for having too few words;
repeated rows are judged alike; all columns stay as they are.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows on which the rules' cost and selectivity are estimated.
SAMPLE_ROWS = 1000

#: Words in a window that counts as repeated.
WINDOW = 5

_SPACE = r" \\x09-\\x0D"
_WORDS = (f"filter(split(coalesce(text, ''), '[{_SPACE}]+'), w -> w <> '')")
_LINES = f"filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^{_SPACE}]')"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` computed once under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


#: Words inside windows that occur twice or more: windows become hashes; if some are
#: equal, they are sorted with their places, and the places with an equal neighbour
#: cover up to five new words each.
_REPEATED = _let("w", f"transform({_WORDS}, x -> xxhash64(x))", f"""
  CASE WHEN size(w) <= {WINDOW} THEN 0L ELSE {_let("g", f'''
    transform(sequence(0, size(w) - {WINDOW}),
              i -> xxhash64({", ".join(f"w[i + {k}]" for k in range(WINDOW))}))''', f'''
    CASE WHEN size(array_distinct(g)) = size(g) THEN 0L ELSE {_let("s",
      "sort_array(transform(g, (x, i) -> struct(x AS x, i AS i)))", f"""
      aggregate(sort_array(transform(
          filter(transform(s, (p, k) -> struct(p.i AS i,
              coalesce(p.x = get(s, k - 1).x, false) OR coalesce(p.x = get(s, k + 1).x, false) AS twin)),
            p -> p.twin), p -> p.i)),
        struct(0L AS total, {-WINDOW} AS last),
        (a, i) -> struct(a.total + least({WINDOW}, i - a.last) AS total, i AS last),
        a -> a.total)""")} END''')} END""")

#: What the rules look at, as SQL over ``text``.
MEASURES = {
    "n_words": f"cast(size({_WORDS}) as long)",
    "word_chars": f"cast(length(regexp_replace(coalesce(text, ''), '[{_SPACE}]+', '')) as long)",
    "n_symbols": "cast(length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', '')) as long)",
    "n_dup_lines": _let("l", _LINES, "cast(size(l) - size(array_distinct(l)) as long)"),
    "n_repeat_words": _REPEATED,
    "n_lines": f"cast(size({_LINES}) as long)",
}

#: Conditions that reject a text.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def _inlined(rule: str) -> Column:
    """A rule with its measures written out over ``text``."""
    names = "|".join(MEASURES)
    return F.expr(re.sub(rf"\b({names})\b", lambda found: f"({MEASURES[found[0]]})", rule))


def cascade_order(docs: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second on a sample, highest first."""
    # Every partition gives its share, so the sample does not grow with their number.
    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1).cache()
    total = max(sample.count(), 1)
    worth = {}
    for name, rule in rules.items():
        start = time.perf_counter()
        rejected = sample.where(_inlined(rule)).count()
        worth[name] = (rejected + 0.5) / total / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=worth.__getitem__, reverse=True)


def keep_good_texts(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """The rows whose text no rule rejects."""
    rules = rules or RULES
    passes = F.lit(True)
    for name in cascade_order(docs, rules):
        passes = passes & ~_inlined(rules[name])
    return docs.where(passes)


def judged(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """All measures of every text, whether a base rule rejects it, and the verdict ``kept``."""
    rules = rules or RULES
    measured = docs.select("doc_id", *[F.expr(sql).alias(name) for name, sql in MEASURES.items()])
    verdict = F.lit(True)
    for name in reversed(cascade_order(docs, rules)):
        verdict = F.when(F.expr(rules[name]), F.lit(False)).otherwise(verdict)
    base = F.expr(" OR ".join(f"({rule})" for rule in BASE_RULES.values()))
    return measured.withColumn("base_failed", base).withColumn("kept", ~base & verdict)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of all documents."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
