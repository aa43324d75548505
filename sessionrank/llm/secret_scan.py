"""Detect credentials and use ownership counts to distinguish live secrets from examples.

Candidates are found with regular expressions. A real credential has one owner, possibly across many
repositories, whereas an example key from documentation is copied by many owners. Distinct owners and
repositories are therefore counted per candidate hash over the whole corpus. Only built-in SQL functions
are used, and candidates are always hashed before being shuffled or written.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sessionrank.llm.expressions import regex_spans
from sessionrank.llm.groups import salted_lookup
from sessionrank.llm.texts import text_or_empty
from sessionrank.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A detection regex with the secret's capture group, validation rules and number of trailing characters."""

    name: str
    pattern: str
    group: int
    min_length: int
    shape: str = ""
    trailing: int = 0

    def secret(self, match: Column) -> Column:
        return regexp_extract(match, self.pattern, self.group) if self.group else match

    def accepts(self, match: Column) -> Column:
        secret = self.secret(match)
        return (length(secret) >= self.min_length) & secret.rlike(self.shape)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Match a documented service token prefix, or a mix of digits, lowercase and uppercase letters.
_TOKEN_SHAPE = r"^(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]))"
_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|12345678|^password$"

# Matches of these patterns are always reported.
BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, 2, 6),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Matches of these looser patterns are reported only when classified as live or shared.
EXTENDED_PATTERNS = (
    SecretPattern("token", r"[A-Za-z0-9+_-]{24,}", 0, 24, _TOKEN_SHAPE),
    SecretPattern("url", r"://[^\s:/@]+:([^\s/@]+)@", 1, 6, trailing=1),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Thresholds for classifying a candidate as a widely copied example or a placeholder.

    Attributes:
        example_owners: Candidates with at least this many owners are examples.
        example_repositories: Candidates with multiple owners and at least this many repositories are also examples.
        min_distinct_characters: Candidates with fewer distinct characters are placeholders.
    """

    example_owners: int = 3
    example_repositories: int = 10
    min_distinct_characters: int = 5


def _find_candidates(
    secret_pattern: SecretPattern,
    rank: int,
    config: OwnershipConfig,
    whole_matches: bool,
) -> Column:
    def build_candidate(span: Column) -> Column:
        secret = secret_pattern.secret(span["match"])
        has_enough_distinct_chars = (
            size(array_distinct(split(secret, ""))) >= config.min_distinct_characters
        )
        end = span["end"] if whole_matches else span["end"] - secret_pattern.trailing
        return struct(
            (span["start"] if whole_matches else end - length(secret)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(secret_pattern.name).alias("kind"),
            sha2(secret, 256).alias("secret_sha256"),
            (has_enough_distinct_chars & ~secret.rlike(_PLACEHOLDER)).alias(
                "looks_live"
            ),
        )

    return transform(
        regex_spans(text_or_empty(), secret_pattern.pattern, secret_pattern.accepts),
        build_candidate,
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute ``n_owners`` and ``n_repositories`` per ``secret_sha256``, with map-side aggregation at every step."""
    locations = candidates.select("secret_sha256", "owner", "repository").distinct()
    counts_by_owner = locations.groupBy("secret_sha256", "owner").count()
    return counts_by_owner.groupBy("secret_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _classify_secret(config: OwnershipConfig) -> Column:
    num_owners = col("n_owners")
    num_repositories = col("n_repositories")
    is_example = (num_owners >= config.example_owners) | (num_owners > 1) & (
        num_repositories >= config.example_repositories
    )
    benign_verdict = when(is_example, "example").when(~col("looks_live"), "placeholder")
    return benign_verdict.when(num_owners > 1, "shared").otherwise("live")


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    whole_matches: bool = True,
    config: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Scan each full text and return ``doc_id`` and ``findings``, one row per input row (none for empty input).

    Each finding has the match's ``kind``, ``start`` and exclusive ``end`` in code points, plus ``secret_sha256``,
    ``n_owners``, ``n_repositories`` and a ``verdict``. In order of precedence, the verdict is ``example`` if widely
    copied, ``placeholder`` if it does not look real, ``live`` if it has one owner, or ``shared``. Findings are sorted
    by start, then by pattern declaration order. Null or empty text has no findings. A null owner or repository
    counts as one distinct value, and duplicate rows do not affect either count. Other columns are not read.
    Texts of any length are scanned in their input partition, using a few times their size in memory.

    Args:
        owner, repository: Names of the columns that identify a document's owner and repository.
        whole_matches: If true, spans include the key name before a secret. Otherwise they cover only the secret, for redaction.
    """
    candidate_arrays = [
        _find_candidates(pattern, rank, config, whole_matches)
        for rank, pattern in enumerate(BASE_PATTERNS + EXTENDED_PATTERNS)
    ]
    location_cols = [
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
    ]
    scanned = docs.select(
        "doc_id", *location_cols, concat(*candidate_arrays).alias("candidates")
    )
    scanned = materialize(scanned.withColumn("serial", monotonically_increasing_id()))
    candidates = scanned.select("serial", "owner", "repository", inline("candidates"))
    with_counts = salted_lookup(
        candidates,
        count_owners_and_repositories(candidates),
        "secret_sha256",
        ["serial"],
    )
    classified = with_counts.withColumn("verdict", _classify_secret(config))
    reported = classified.where(
        (col("rank") < len(BASE_PATTERNS)) | col("verdict").isin("live", "shared")
    )
    finding = struct(
        "start",
        "rank",
        "end",
        "kind",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda f: f.dropFields("rank")
    )
    findings_by_row = reported.groupBy("serial").agg(sorted_findings.alias("findings"))
    return scanned.join(findings_by_row, "serial", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def filter_findings(field: str, *values: str) -> Column:
    """Filter ``findings`` to those whose ``field`` is in ``values``."""
    return F.filter("findings", lambda finding: finding[field].isin(*values))


def format_findings(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
        ",",
    )
