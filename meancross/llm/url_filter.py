"""Classify URLs with explicit rules, falling back to logistic regression on hashed character n-grams.

The host runs from the first `://` to the next `/`, `?`, `#` or end of string, and is ASCII-lowercased. The path runs
from there to the next `?`, `#` or end of string. Both are empty if the URL is null or has no `://`.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import (
    balanced_sample,
    broadcast_if_small,
    text_or_empty,
    unique_column_name,
    with_arrow_columns,
)
from meancross.llm.hashing import GOLDEN, mix_hash64
from meancross.llm.logistic import SparseRows, fit_logistic, logistic
from meancross.llm.texts import CodePoints
from meancross.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
FEATURE_BITS = 18
MAX_EXAMPLES = 4_000
L2_PENALTY = 0.02
URL_BYTES_PER_BLOCK = 1 << 18
RANKED_RULE = pa.struct(
    {
        "rank": pa.int64(),
        "path": pa.string(),
        "name": pa.string(),
        "verdict": pa.string(),
    }
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a `path` prefix on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's host and path, concatenated."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic model of the log odds that a URL should be blocked: one weight per hash bucket, plus an intercept."""

    weights: np.ndarray
    intercept: float


def host_and_path(url: str) -> dict[str, Column]:
    """Return expressions that extract `host` and `path` from a URL column."""
    host, path = (
        F.regexp_extract(text_or_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    url: str = "url",
    blocked: str = "blocked",
) -> UrlModel:
    """Fit a model on URLs labelled by the `blocked` column.

    At most `max_examples` distinct rows are sampled by hash, half from each class. Rows with a null label
    are ignored. If the input is empty or has no blocked URLs, the model allows everything.
    """
    df = labelled.select(
        *host_and_path(url).values(), F.col(blocked).cast("boolean")
    ).toDF("host", "path", "blocked")
    sample = balanced_sample(
        materialize(df.distinct()), F.col("blocked"), max_examples
    ).toArrow()
    hosts, paths, labels = (column.combine_chunks() for column in sample.columns)
    return UrlModel(
        *fit_logistic(
            _features(hosts, paths), labels.to_numpy(zero_copy_only=False), L2_PENALTY
        )
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the model's `p_block`, the matched `rule` (if any) and the `verdict`.

    The longest matching rule applies, with ties broken by rule order. If none matches, the URL is blocked when
    `p_block` exceeds `threshold`. A null or malformed URL matches no rule and has no n-grams, so its score depends
    only on the intercept. Rows are classified independently without truncation, and empty input returns no rows.
    """
    weights = df.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_batch(
        _urls: pa.Array, hosts: pa.Array, paths: pa.Array
    ) -> list[np.ndarray]:
        return [logistic(_features(hosts, paths).times(weights.value) + intercept)]

    parsed_df = df.withColumns(host_and_path(url))
    scored_df = with_arrow_columns(
        parsed_df,
        [url, "host", "path"],
        "p_block double",
        score_batch,
        URL_BYTES_PER_BLOCK,
    )
    rule_col = unique_column_name(df, "best_rule")
    fallback = F.when(F.col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    decision_cols = {
        "rule": F.col(rule_col)["name"],
        "verdict": F.coalesce(F.col(rule_col)["verdict"], fallback),
    }
    return (
        _with_best_rule(scored_df, rules, rule_col)
        .withColumns(decision_cols)
        .drop(rule_col)
    )


def _with_best_rule(df: DataFrame, rules: Sequence[Rule], rule_col: str) -> DataFrame:
    """Add `rule_col` with the longest rule matching each row's `host` and `path`, or null if none matches.

    Rules are joined on the host suffix, once per distinct number of domain labels among the rule hosts, so neither
    the query plan nor the per-row cost grows with the number of hosts.
    """
    by_host = defaultdict(list)
    for rank, rule in enumerate(sorted(rules, key=lambda rule: -len(rule.name))):
        by_host[rule.host].append((rank, rule.path, rule.name, rule.verdict))
    join_key = unique_column_name(df, "rule_host")
    candidates_col = unique_column_name(df, "host_rules")
    table = {
        join_key: pa.array(list(by_host), pa.string()),
        candidates_col: pa.array(list(by_host.values()), pa.list_(RANKED_RULE)),
    }
    lookup_df = broadcast_if_small(df.sparkSession.createDataFrame(pa.table(table)))

    first_match = F.get(
        F.filter(candidates_col, lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    df = df.withColumn(
        rule_col,
        F.lit(None).cast(lookup_df.schema[candidates_col].dataType.elementType),
    )
    for n_labels in sorted({host.count(".") + 1 for host in by_host}):
        joined_df = df.join(
            lookup_df,
            F.substring_index("host", ".", -n_labels) == F.col(join_key),
            "left",
        )
        df = joined_df.withColumn(rule_col, F.least(rule_col, first_match)).drop(
            join_key, candidates_col
        )
    return df


def _features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Build n-gram features, hashing and scaling host and path separately so a long path cannot outweigh the host."""
    coo_entries = []
    for part_no, part in enumerate((hosts, paths), start=1):
        # "#" cannot occur in a host or path, so it is safe as a boundary marker.
        characters = CodePoints(
            pc.binary_join_element_wise("#", part.cast(pa.string()), "#", "")
        )
        row_ids = characters.owners(np.arange(len(characters.codes)))
        scale = np.diff(characters.bounds) ** -0.5
        hashes = np.full(len(row_ids), part_no, np.uint64)
        for offset in range(LONGEST_GRAM):
            last_codes = characters.codes[offset:]
            hashes = mix_hash64(hashes[: len(last_codes)] * GOLDEN + last_codes)
            if offset + 1 >= SHORTEST_GRAM:
                valid = np.flatnonzero(row_ids[: len(hashes)] == row_ids[offset:])
                coo_entries.append(
                    (
                        row_ids[valid],
                        (hashes[valid] >> 64 - FEATURE_BITS).view(np.int64),
                        scale[row_ids[valid]],
                    )
                )
    return SparseRows(
        *map(np.concatenate, zip(*coo_entries)), (len(hosts), 1 << FEATURE_BITS)
    )
