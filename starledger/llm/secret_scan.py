"""Detect secrets and link the parts of multipart credentials using only DataFrame functions.

Strong rule matches are always reported. Weak rules (user names, short passwords, random-looking
strings, hosts) produce too many false positives on their own, so their matches are reported only
when a complementary match is nearby in the same scope. A secret complements an identifier or an
endpoint, and vice versa. Scopes are delimited by blank lines and ``[section]`` headers.

Each rule's matches are leftmost and non-overlapping. A span covers the full match as a zero-based,
end-exclusive range of code points. The scan emits only positions, so no secret is stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import Workspace, store_result

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class DetectionRule:
    """A Java regex that detects one kind of credential part.

    Matches whose ``value_group`` is shorter than ``min_length`` are dropped. Every match must contain
    one of the ``clues`` substrings, which serve as a cheap prefilter for the regex.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        value_group=2,
        min_length=8,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", strong=True, clues=("AKIA",)
    ),
    DetectionRule("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
)
WEAK_RULES = (
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|key|app|account)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        clues=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_key)?){_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}""",
        clues=_ASSIGNMENT_OPERATORS,
    ),
    # 32 to 88 token characters with at least one digit, one uppercase letter and one lowercase letter.
    DetectionRule(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{32,88}}+(?!{_TOKEN_CHAR_PATTERN}))"
        rf"(?={_TOKEN_CHAR_PATTERN}*?[0-9])(?={_TOKEN_CHAR_PATTERN}*?[A-Z])(?={_TOKEN_CHAR_PATTERN}*?[a-z]){_TOKEN_CHAR_PATTERN}++={{0,2}}",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        r"(?i)(?<![a-z])(?:(?:https?|s?ftp|ssh|s3|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb)://"
        rf"|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}(?!\w+://))\w(?:[\w.-]*\w)?(?::\d+)?",
        clues=_ASSIGNMENT_OPERATORS,
    ),
)
RULES = STRONG_RULES + WEAK_RULES

_SCOPE_END_RULE = DetectionRule(
    "scope_end", "", r"\n[\x20\t\r]*+(?=\n|\[[\w\x20.-]{1,80}\]\r?\n)"
)


def scan_secrets(
    docs_df: DataFrame, rules: Sequence[DetectionRule] = RULES, max_gap: int = 200
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``findings``, sorted by start offset and then rule.

    Each finding has ``start``, ``end``, ``kind``, ``role``, ``strong`` and ``linked_to``, the start
    offsets of complementary matches within ``max_gap`` characters. A weak match that overlaps a
    strong one is dropped as a duplicate.

    Null or empty texts have no findings. Rows with null or duplicate ids are scanned independently,
    other columns are ignored, and empty input produces an empty result.
    """
    scanned_df = store_result(_scan(docs_df, rules), "secret-matches")
    with Workspace() as workspace:
        matches_df = workspace.store(
            _locate_matches(scanned_df, [*rules, _SCOPE_END_RULE]), "credential-parts"
        )
        findings_df = store_result(
            _collect_findings(_link_matches(matches_df, max_gap)), "secret-findings"
        )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _scan(docs_df: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Collect each rule's ``matches`` in a single pass, with the scope delimiters as the last entry.

    Weak secrets and scopes matter only for linking, so they are skipped in texts with no identifier or endpoint.
    """
    text = F.col("text")
    anchor_cols = {
        rule: f"rule_{i}" for i, rule in enumerate(rules) if rule.role != SECRET
    }
    can_link = reduce(
        or_, [F.col(name).isNotNull() for name in anchor_cols.values()], F.lit(False)
    )

    def get_matches(rule: DetectionRule) -> Column:
        if rule in anchor_cols:
            return F.col(anchor_cols[rule])
        return F.when(F.lit(rule.strong) | can_link, _measure_matches(text, rule))

    matches = F.array(*map(get_matches, [*rules, _SCOPE_END_RULE]))
    return (
        docs_df.select("doc_id", "text")
        .withColumns(
            {name: _measure_matches(text, rule) for rule, name in anchor_cols.items()}
        )
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            matches.alias("matches"),
        )
    )


def _measure_matches(text: Column, rule: DetectionRule) -> Column:
    """Return each match's end offset relative to the previous match's end, its length, and its value length."""
    # Each segment runs from one match's end to the next, so a cumulative sum of lengths gives the end offsets.
    segment_pattern = F.lit(rf"\G(?s:.*?)({rule.pattern})")

    def get_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, segment_pattern, group), lambda x: F.length(x)
        )

    match_lengths = F.arrays_zip(
        get_lengths(0).alias("advance"),
        get_lengths(1).alias("length"),
        get_lengths(1 + rule.value_group).alias("value"),
    )
    passes_prefilter = reduce(or_, map(text.contains, rule.clues))
    return F.when(passes_prefilter & text.rlike(rule.pattern), match_lengths)


def _locate_matches(scanned_df: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return the span and scope index of each match that meets its rule's minimum length."""

    def get_rule_attr(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in rules])[F.col("rule")].alias(
            attribute
        )

    def cumulative_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    is_scope_end = F.col("kind") == _SCOPE_END_RULE.kind
    return (
        scanned_df.filter(
            F.exists(F.slice("matches", 1, len(rules) - 1), lambda x: x.isNotNull())
        )
        .select("row", F.posexplode("matches").alias("rule", "found"))
        .select("row", "rule", F.posexplode("found").alias("number", "match"))
        .repartition("row")
        .withColumn(
            "end",
            F.sum("match.advance").over(cumulative_window(["row", "rule"], ["number"])),
        )
        .filter(F.col("match.value") >= get_rule_attr("min_length"))
        .withColumn("start", F.col("end") - F.col("match.length"))
        .select(
            "row",
            "start",
            "rule",
            "end",
            get_rule_attr("kind"),
            get_rule_attr("role"),
            get_rule_attr("strong"),
        )
        .withColumn(
            "scope",
            F.count_if(is_scope_end).over(
                cumulative_window(["row"], ["start", "rule"])
            ),
        )
        .filter(~is_scope_end)
    )


def _link_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Link each match to nearby complementary matches and flag overlaps with strong matches.

    Uses a range join binned by text offset. Each bin holds a bounded number of matches, so the cost
    stays linear even for a document made up entirely of credentials.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
        ).alias("bin")

    candidates_df = matches_df.select(
        "row",
        "scope",
        F.struct("start", "end", "role", "strong").alias("other"),
        explode_bins(max_gap),
    )
    gap = F.greatest("start", "other.start") - F.least("end", "other.end")
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    linked_start = F.when(
        is_complementary & gap.between(0, max_gap), F.col("other.start")
    )
    return (
        matches_df.select("*", explode_bins(0))
        .join(candidates_df, ["row", "scope", "bin"])
        .groupBy(matches_df.columns)
        .agg(
            F.sort_array(F.collect_set(linked_start)).alias("linked_to"),
            F.bool_or(F.col("other.strong") & (gap < 0)).alias("shadowed"),
        )
    )


def _collect_findings(linked_df: DataFrame) -> DataFrame:
    finding = F.struct("start", "rule", "end", "kind", "role", "strong", "linked_to")
    sorted_findings = F.sort_array(F.collect_list(finding))
    return (
        linked_df.filter(
            F.col("strong") | (~F.col("shadowed") & (F.size("linked_to") > 0))
        )
        .groupBy("row")
        .agg(
            F.transform(sorted_findings, lambda x: x.dropFields("rule")).alias(
                "findings"
            )
        )
    )
