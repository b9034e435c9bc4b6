"""Secret detection in text, with each finding classified by how widely it occurs in the corpus.

A regex cannot distinguish a live key from a tutorial's example key, but corpus frequency can: an example appears under
many owners and a live key under one. Candidates are therefore hashed and counted by distinct repositories and owners.
The scan outputs only hashes and positions, so results never expose a secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.frames import digest, sanitize_text
from cartwake.llm.workers import parse_arrow_schema, make_arrow_udf
from cartwake.operators.joins import lookup_join
from cartwake.runtime import materialize_as_table


class Detector(NamedTuple):
    """A detection rule for one kind of secret. The secret is the last capture group, or the full match if none exists.

    Matches of a `base` kind are always reported. Other matches are reported only if they look live and are not
    classified as examples.
    """

    kind: str
    pattern: str
    base: bool = False
    min_length: int = 0
    min_entropy: float = 3.0


# Patterns must behave the same in Python and RE2, because RE2 prefilters the texts before the Python scan.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", r"[0-9a-f]{16,}", base=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/= \r\n]+)-----END",
    ),
    Detector(
        "service_key",
        r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector(
        "web_token", r"\beyJ[A-Za-z0-9_]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Detector("url_password", r"://[^ \t\r\n/:@]+:([^ \t\r\n/@]{8,})@"),
    Detector("opaque", r"[A-Za-z0-9+/]{32,}", min_entropy=4.5),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

_COMPILED_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]
_COMBINED_PATTERN = "|".join(f"(?:{detector.pattern})" for detector in DETECTORS)
_CANDIDATE_SCHEMA = "kind string, start long, end long, match_start long, fingerprint string, looks_live boolean"


def _looks_live(secret: str, min_entropy: float) -> bool:
    """Check for at least `min_entropy` bits per character and at least two of lowercase, uppercase and digits."""
    counts = Counter(secret)
    entropy = -sum(
        count * math.log2(count / len(secret)) for count in counts.values()
    ) / len(secret)
    num_char_classes = sum(
        any(map(predicate, counts))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return entropy >= min_entropy and num_char_classes >= 2


def find_secret_candidates(text: str) -> list[tuple]:
    """Return each detector's leftmost non-overlapping matches, skipping non-base ones fully covered by earlier ones."""
    candidates, covered = [], bytearray(len(text))
    for detector, pattern in zip(DETECTORS, _COMPILED_PATTERNS):
        for match in pattern.finditer(text):
            secret, (start, end) = match.group(pattern.groups), match.span(
                pattern.groups
            )
            if len(secret) >= detector.min_length and (
                detector.base or covered.find(0, start, end) >= 0
            ):
                covered[start:end] = b"\1" * len(secret)
                fingerprint = hashlib.sha256(secret.encode()).hexdigest()[:32]
                looks_live = _looks_live(secret, detector.min_entropy)
                candidates.append(
                    (detector.kind, start, end, match.start(), fingerprint, looks_live)
                )
    return candidates


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _COMBINED_PATTERN)


def _scan_documents(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    result_type = pa.list_(pa.struct(parse_arrow_schema(_CANDIDATE_SCHEMA)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        flags = enumerate(_may_contain_secret(texts).to_pylist())
        return pa.array(
            [
                find_secret_candidates(texts[i].as_py()) if hit else []
                for i, hit in flags
            ],
            result_type,
        )

    candidates = make_arrow_udf(
        docs.sparkSession, scan_batch, f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )(sanitize_text())
    ownership_cols = F.col(repository).alias("repository"), F.col(owner).alias("owner")
    return docs.select("doc_id", *ownership_cols, F.inline(candidates))


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per finding: `doc_id`, `kind`, positions, `fingerprint`, `repositories`, `owners` and `verdict`.

    `start` and `end` delimit the secret itself. `match_start` is the start of the full regex match, which for an
    assignment is the variable name, such as `token`.

    Positions are zero-based code point offsets, and `end` is exclusive. `repository` and `owner` name the columns that
    identify a document's origin; `repositories` and `owners` are their distinct counts for the same secret across
    `docs`. The verdict is the first of these that applies:

    * `example`: it appears under at least `example_owners` owners and `example_repositories` repositories;
    * `weak`: it has too little entropy or too few character classes to be randomly generated;
    * `shared`: it appears under more than one owner, as when a repository with a leak is forked;
    * `live`: it appears under a single owner, in any number of repositories.

    Null and empty texts produce no findings. Null owners and repositories are not counted, so they never cause a key to
    be classified as an example. Duplicate rows are reported and counted once. Long texts are not truncated, other
    columns are ignored, and an empty input returns no rows.
    """
    candidates = materialize_as_table(_scan_documents(docs, repository, owner))
    ownership_counts = candidates.groupBy("fingerprint").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    verdict = (
        F.when(
            (F.col("owners") >= example_owners)
            & (F.col("repositories") >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "weak")
        .when(F.col("owners") > 1, "shared")
        .otherwise("live")
    )
    classified_df = lookup_join(
        candidates, ownership_counts, ["fingerprint"], "inner"
    ).withColumn("verdict", verdict)
    findings_df = classified_df.filter(
        F.col("kind").isin(*BASE_KINDS) | F.col("verdict").isin("live", "shared")
    )
    return findings_df.drop("repository", "owner", "looks_live").distinct()


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    """Replace the sorted spans in `text` with the placeholder, merging overlapping and adjacent spans."""
    fragments, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not fragments:
            fragments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return placeholder.join([*fragments, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    placeholder: str = "[SECRET]",
    **options,
) -> DataFrame:
    """Return all rows of `docs`, with every `find_secrets` finding except examples redacted from `text`.

    Null texts, texts with nothing to redact and all other columns are unchanged. Only documents that match a pattern
    are shuffled.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        redacted = (
            _redact_spans(text.as_py(), text_spans.as_py() or [], placeholder)
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(redacted, pa.string())

    has_match = make_arrow_udf(docs.sparkSession, _may_contain_secret, "boolean")(
        sanitize_text()
    )
    # Use the text digest as the join key: spans are specific to a text, and ids may be null or duplicated.
    keyed_df = docs.filter(has_match).select(
        digest(sanitize_text()).alias("doc_id"), F.struct("*").alias("row")
    )
    matched_df = materialize_as_table(keyed_df)
    row = F.col("row")
    scan_df = matched_df.select(
        "doc_id",
        "row.text",
        row[repository].alias("repository"),
        row[owner].alias("owner"),
    )
    secrets = find_secrets(scan_df, "repository", "owner", **options).filter(
        "verdict != 'example'"
    )
    spans = secrets.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    redacted_text = F.arrow_udf(redact_batch, "string")(
        sanitize_text(row["text"]), F.col("spans")
    )
    redacted_df = lookup_join(matched_df, spans, ["doc_id"]).select(
        row.withField("text", redacted_text).alias("row")
    )
    return docs.filter(~has_match).union(redacted_df.select("row.*"))
