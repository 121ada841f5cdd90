"""Detect and redact PII using weak supervision. No Python code runs on the executors.

Patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each one.
Expectation-maximisation over all candidates estimates each labeling function's reliability. The posteriors train a
classifier that also uses a span's shape and neighbouring words and makes the final prediction. Valid e-mail
addresses, IP addresses, card numbers and international phone numbers are always reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from blotter.llm import weak_supervision
from blotter.llm.frames import PositionalFrame, sanitize_text
from blotter.llm.pii_labelers import (
    EVIDENCE,
    ENTITY_TYPES,
    LABELING_FUNCTIONS,
    LabelingFunction,
    entity_type_dispatch_sql,
)
from blotter.operators.joins import lookup_join
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

_CONTEXT_CHARS = 48

# Label for a span of a ``certain`` entity type that failed validation but was still accepted, such as a mistyped card.
_UNVALIDATED_KIND = "number"


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    labelers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, sorted by ``start`` and then ``ENTITY_TYPES`` order.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (zero-based, end exclusive), a ``certain``
    flag and the classifier's ``probability``. Spans not flagged ``certain`` must score above ``threshold`` and must
    not be contained in a ``certain`` span. The classifier is trained on at most ``max_examples`` candidates.

    Null and empty texts have no spans, and rows with null or duplicate ids each get their own spans. An existing
    ``spans`` column is overwritten, and empty input gives empty output. To adapt detection to a corpus, pass custom
    ``labelers`` along with the defaults.
    """
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    candidates = materialize(
        _with_votes(_extract_candidates(frame.rows.select("row", "text")), labelers)
    )
    reliabilities = weak_supervision.estimate_reliabilities(
        candidates, [labeler.trust for labeler in labelers]
    )
    weights = weak_supervision.fit_classifier(candidates, reliabilities, max_examples)
    scored = candidates.withColumn("probability", weak_supervision.probability(weights))
    label_sql = entity_type_dispatch_sql(
        lambda entity: f"if(certain = {entity.certain}, '{entity.name}', '{_UNVALIDATED_KIND}')"
    )
    span = expr(
        f"struct(start, kind, struct({label_sql} AS kind, start, end, certain, probability) AS span)"
    )
    accepted = scored.where(col("certain") | (col("probability") > threshold))
    row_spans = accepted.groupBy("row").agg(
        sort_array(collect_list(span))["span"].alias("spans")
    )
    return frame.restore(
        lookup_join(frame.rows, row_spans, ["row"], "left"),
        spans=coalesce("spans", array()),
    )


def redact_pii(text_column: str = "text") -> Column:
    """Return the text with each span from :func:`detect_pii` replaced by ``<KIND>``, merging overlapping spans."""
    initial = struct(lit(0).cast("long").alias("done"), lit("").alias("text"))
    text = sanitize_text(text_column)

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc["done"] + 1, span["start"] - acc["done"])
        chunk = when(
            span["start"] >= acc["done"],
            format_string("%s<%s>", gap_text, upper(span["kind"])),
        )
        redacted = concat_ws("", acc["text"], chunk)
        return struct(
            greatest(acc["done"], span["end"]).alias("done"), redacted.alias("text")
        )

    return aggregate(
        "spans",
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["done"] + 1)),
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``certain`` spans as per-type counts and a digest, plus a list of all its spans."""
    detected = detect_pii(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    counts = [
        expr(
            f"bigint(size(filter(spans, span -> span.kind = '{entity.name}'))) AS n_{entity.name}"
        )
        for entity in ENTITY_TYPES
        if entity.certain
    ]
    digest = sha2(_format_spans(F.filter("spans", lambda span: span["certain"])), 256)
    return detected.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Extract the leftmost non-overlapping matches of each entity type, with their offsets and surrounding context.

    Spark's regex extraction doesn't return offsets, so they are computed as a running sum of match and gap lengths.
    """
    flag_columns = {
        chars: f"holds_{i}"
        for i, chars in enumerate(
            dict.fromkeys(entity.needs for entity in ENTITY_TYPES)
        )
    }
    prefilters = {
        name: " OR ".join(f"contains(text, '{c}')" for c in chars) or "true"
        for chars, name in flag_columns.items()
    }
    extracted = texts.selectExpr(
        "*", *(f"{predicate} AS {name}" for name, predicate in prefilters.items())
    ).selectExpr(
        "row",
        "text",
        *(
            f"if({flag_columns[entity.needs]}, regexp_extract_all(text, r'{entity.pattern}', 0), array()) AS {entity.name}"
            for entity in ENTITY_TYPES
        ),
    )
    stack_args = ", ".join(
        f"{i}, {entity.name}, if(size({entity.name}) > 0, split(text, r'{entity.pattern}', -1), array(''))"
        for i, entity in enumerate(ENTITY_TYPES)
    )
    matches = extracted.selectExpr(
        "row", f"stack({len(ENTITY_TYPES)}, {stack_args}) AS (kind, found, gaps)"
    )
    matches = matches.selectExpr(
        "row", "kind", "gaps", "posexplode(found) AS (number, value)"
    ).selectExpr(
        "row",
        "kind",
        "number",
        "value",
        "char_length(gaps[number]) + char_length(value) AS advance",
        f"right(gaps[number], {_CONTEXT_CHARS}) AS before",
        f"left(gaps[number + 1], {_CONTEXT_CHARS}) AS after",
    )
    end = F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("number"))
    return (
        matches.repartition("row")
        .withColumn("end", end)
        .withColumn("start", expr("end - char_length(value)"))
    )


def _with_votes(
    candidates: DataFrame, labelers: Sequence[LabelingFunction]
) -> DataFrame:
    """Reduce candidates to their offsets, ``votes`` and hashed ``features``, so no raw PII is stored."""
    enriched = candidates.selectExpr(
        "*", "regexp_replace(value, '[^0-9]', '') AS digits"
    )
    enriched = enriched.withColumns(
        {name: expr(rule) for name, rule in EVIDENCE.items()}
    )
    votes_sql = ", ".join(
        f"coalesce(2 * int({labeler.vote}) - 1, 0)" for labeler in labelers
    )
    certain_sql = entity_type_dispatch_sql(
        lambda entity: "valid" if entity.certain else "false"
    )
    labeled = enriched.selectExpr(
        "*", f"array({votes_sql}) AS votes", f"{certain_sql} AS certain"
    )
    max_certain_end = F.max(when(col("certain"), col("end")).otherwise(0)).over(
        Window.partitionBy("row").orderBy("start")
    )
    lexical_features = [
        "''",
        r"regexp_replace(regexp_replace(regexp_replace(value, r'\p{Ll}+', 'a'), r'\p{Lu}+', 'A'), '[0-9]', '0')",
        r"lower(regexp_extract(before, r'(\p{L}+)\P{L}*$'))",
        r"lower(regexp_extract(after, r'(\p{L}+)'))",
    ]
    # Reserve the first slots for votes so that hashed features cannot collide with them.
    n_reserved = 3 * len(labelers)
    n_hashed = weak_supervision.FEATURE_SLOTS - 3 * len(labelers)
    vote_slots = (
        "filter(transform(votes, (vote, i) -> 3 * i + 1 + vote), slot -> slot % 3 != 1)"
    )
    hashed_slots = f"transform(array({', '.join(lexical_features)}), (trait, i) -> {n_reserved} + pmod(hash(kind, i, trait), {n_hashed}))"
    features_sql = f"{vote_slots} || {hashed_slots} AS features"
    filtered = labeled.withColumn("reach", max_certain_end).where(
        "certain OR end > reach"
    )
    return filtered.selectExpr(
        "row", "kind", "start", "end", "certain", "votes", features_sql
    )
