"""Redaction of PII and of the terms that could re-identify it (after Sánchez and Batet, 2016).

The protected *entities* are the identifiers in the corpus. Masking one achieves little if a name that always co-occurs
with it remains. For a word sampled at random from the corpus, let c be the event that it is near a given entity, and
t the event that it is a given term. The entity's information content is -log P(c), of which the term reveals
log P(c | t) / P(c), the pointwise mutual information. Their ratio is the term's *disclosure*: 1 if the term occurs
only near the entity, 0 if the two are independent.

A term that discloses too much about an entity is masked throughout the documents containing that entity. It is
generalised to its prefix if the prefix has low disclosure in the corpus, and redacted otherwise.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    PositionalFrame,
    slice_batches,
    to_python_values,
    with_row_udf,
)
from tillhouse.llm.identifiers import (
    canonicalize_identifier,
    find_identifiers,
    build_placeholders,
)
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet

_WORD = re.compile(r"\w+")
# Terms are counted at three levels: the full term, its stem ("ros*"), and a wildcard matching any word.
_STEM_LETTERS = 3
_WILDCARD = "*"
_REDACTED_TERM = "[TERM]"
# A task flushes its partial counts once it exceeds this many distinct words.
_COUNTS_PER_BATCH = 500_000

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def _stem(term: str) -> str:
    return term[:_STEM_LETTERS] + _WILDCARD


def _roll_up_term_counts(word_counts: Counter[str]) -> Counter[str]:
    counts = Counter({_WILDCARD: word_counts.total()})
    for word, count in word_counts.items():
        term = word.lower()
        counts[term] += count
        counts[_stem(term)] += count
    return counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(word_counts: Counter[str]) -> pa.RecordBatch:
        counts = _roll_up_term_counts(word_counts)
        return pa.record_batch({"term": list(counts), "count": list(counts.values())})

    word_counts: Counter[str] = Counter()
    for batch in slice_batches(batches):
        for text in to_python_values(batch["text"].drop_null()):
            word_counts.update(_WORD.findall(text))
        if len(word_counts) > _COUNTS_PER_BATCH:
            yield to_record_batch(word_counts)
            word_counts.clear()
    yield to_record_batch(word_counts)


def _count_cooccurrences(text: str, max_distance: int) -> list[tuple[str, str, int]]:
    """Count the occurrences of each term within `max_distance` words of each entity in `text`."""
    words = list(_WORD.finditer(text))
    contexts = defaultdict(set)
    for kind, start, end in find_identifiers(text):
        lo = bisect_right(words, start, key=re.Match.end)
        hi = bisect_left(words, end, key=re.Match.start)
        contexts[canonicalize_identifier(kind, text[start:end])].update(
            range(max(0, lo - max_distance), min(len(words), hi + max_distance))
        )
    cooccurrences = {
        entity: _roll_up_term_counts(Counter(words[i][0] for i in indices))
        for entity, indices in contexts.items()
    }
    return [
        (entity, term, count)
        for entity, counts in cooccurrences.items()
        for term, count in counts.items()
    ]


def _find_revealing_terms(
    corpus: DataFrame,
    pii_docs: DataFrame,
    threshold: float,
    max_distance: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each `term` whose disclosure of an `entity` is at least `threshold`, with its `replacement`.

    Both inputs must have a `text` column.
    """
    cooccurrences = with_row_udf(
        pii_docs,
        ["text"],
        "near array<struct<entity: string, term: string, count: bigint>>",
        lambda text: (_count_cooccurrences(text, max_distance),),
    )
    pairs = (
        cooccurrences.select(inline("near"))
        .groupBy("entity", "term")
        .agg(F.sum("count").alias("together"))
    )
    term_counts = corpus.mapInArrow(_count_terms, "term string, count bigint")
    term_counts = term_counts.groupBy("term").agg(F.sum("count").alias("in_all"))
    pairs = scratch.table(
        join_aggregate(pairs, term_counts, ["term"]).withColumn(
            "surprise", expr("ln(in_all / together)")
        )
    )

    entities = pairs.filter(col("term") == _WILDCARD).selectExpr(
        "entity", "surprise AS information"
    )
    disclosure = 1 - try_divide("surprise", "information")
    risky_pairs = scratch.table(
        pairs.join(entities, "entity").filter(disclosure >= threshold)
    )

    is_stem = col("term").endswith(_WILDCARD)
    stems = risky_pairs.filter(is_stem).selectExpr(
        "entity", "term AS stem", "true AS is_risky"
    )
    terms = risky_pairs.filter(~is_stem).withColumn(
        "stem", concat(substring("term", 1, _STEM_LETTERS), lit(_WILDCARD))
    )
    can_generalise = isnull("is_risky") & (length("term") > _STEM_LETTERS)
    replacement = (
        when(can_generalise, col("stem")).otherwise(_REDACTED_TERM).alias("replacement")
    )
    return terms.join(stems, ["entity", "stem"], "left").select(
        "entity", "term", replacement
    )


def _sanitise_text(text: str, rules: list[dict] | None) -> tuple[list, str]:
    """Return the spans to redact and the sanitised text, given the replacement rules for the terms in `text`."""
    spans = find_identifiers(text)
    entities = {
        canonicalize_identifier(kind, text[start:end]) for kind, start, end in spans
    }
    replacements: dict[str, str] = {}
    for rule in rules or ():
        if (
            rule["entity"] in entities
            and replacements.get(rule["term"]) != _REDACTED_TERM
        ):
            replacements[rule["term"]] = rule["replacement"]

    masks = build_placeholders(spans)
    edits = list(masks)
    for word in _WORD.finditer(text) if replacements else ():
        if replacement := replacements.get(word[0].lower()):
            next_mask_index = bisect_right(
                masks, word.start(), key=lambda mask: mask[1]
            )
            if next_mask_index == len(masks) or word.end() <= masks[next_mask_index][0]:
                spans.append(("term", *word.span()))
                edits.append((*word.span(), replacement))

    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        parts += text[cursor:start], replacement
        cursor = end
    return sorted(spans, key=lambda span: span[1]), "".join(parts) + text[cursor:]


def sanitise(
    docs: DataFrame, threshold: float = 0.9, max_distance: int = 10
) -> DataFrame:
    """Redact PII in `text`, adding or replacing the `spans` and `sanitised` columns.

    A span has a kind (email, ip, card, phone, or term for a revealing word) and start and end offsets in code points.
    A term is revealing if it occurs within `max_distance` words of an entity at least once anywhere in the corpus,
    and its disclosure is at least `threshold`. Counts cover every word of every row, including duplicate rows.

    Text without identifiers is left unchanged and never shuffled. Null text has no spans and stays null.
    `doc_id` may be null or duplicated. Empty input returns no rows.
    """
    frame = PositionalFrame(docs)
    text_col = frame.alias("text")
    flagged = with_row_udf(
        frame.rows,
        [text_col],
        "is_personal boolean",
        lambda text: (bool(find_identifiers(text)),),
    )
    # Hash collisions on the key are safe: each row ignores rules for entities it does not contain.
    pii_docs = checkpoint_to_parquet(
        flagged.filter("is_personal").withColumn(
            "key", xxhash64(frame["doc_id"], text_col)
        )
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        corpus = frame.rows.select(text_col).toDF("text")
        pii_texts = pii_docs.select("key", col(text_col).alias("text"))
        revealing_terms = _find_revealing_terms(
            corpus, pii_texts, threshold, max_distance, scratch
        )
        terms = with_row_udf(
            pii_texts,
            ["text"],
            "terms array<string>",
            lambda text: (list(set(map(str.lower, _WORD.findall(text)))),),
        )
        rules = terms.select("key", explode("terms").alias("term")).join(
            scratch.table(revealing_terms), "term"
        )
        rules = checkpoint_to_parquet(
            rules.groupBy("key").agg(
                collect_set(struct(*revealing_terms.columns)).alias("rules")
            )
        )

    output_schema = f"spans {_SPANS_TYPE}, sanitised string"
    redacted_docs = with_row_udf(
        pii_docs.join(rules, "key", "left"),
        [text_col, "rules"],
        output_schema,
        _sanitise_text,
    )
    clean_docs = flagged.filter("NOT is_personal").withColumns(
        {"spans": array().cast(_SPANS_TYPE), "sanitised": col(text_col)}
    )
    return frame.restore(redacted_docs, "spans", "sanitised").union(
        frame.restore(clean_docs, "spans", "sanitised")
    )
