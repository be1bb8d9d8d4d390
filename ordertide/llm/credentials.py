"""Credential detection in text, using only DataFrame operations.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
sufficient evidence on their own. Weak patterns, such as usernames or IP addresses, are common in
harmless text and are reported only if a complementary match is nearby in the same paragraph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.frames import document_key, stored_steps
from ordertide.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """A rule selecting leftmost non-overlapping matches of Java regex ``pattern`` that pass ``check``."""

    kind: str
    role: str
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_LONG_ASSIGNMENT = f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{6}}"
_ANY_VALUE = r"""[^\s"',;&]+"""

# Strong rules come before weak ones. This order breaks ties between spans with the same start.
RULES = (
    CredentialRule(
        "assign",
        SECRET,
        f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}+",
        f"^{_LONG_ASSIGNMENT}",
        strong=True,
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    CredentialRule("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    CredentialRule(
        "password",
        SECRET,
        f"(?i:p(?:ass(?:word|wd|phrase)?|wd)){_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
        f"^(?!{_LONG_ASSIGNMENT})",
    ),
    CredentialRule(
        "random",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialRule("userinfo", SECRET, r"://[^\s/:@]+:[^\s/@]+@"),
    CredentialRule(
        "account",
        IDENTIFIER,
        f"(?i:user(?:_?name|_?id)?|login|account(?:_?id)?|(?:client|key)_?id){_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
    ),
    CredentialRule("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,19}://[^\s"'<>]+"""),
    CredentialRule(
        "host",
        ENDPOINT,
        f"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
    ),
    CredentialRule(
        "address", ENDPOINT, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?\b"
    ),
)

_SCOPE_BREAK = CredentialRule("break", "break", r"\n[\x20\t\r]*\n")
_SPANS_SCHEMA = (
    "array<struct<start:int,rule:int,end:int,kind:string,role:string,linked:boolean>>"
)


def find_credentials(
    documents: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, sorted by start and then rule index.

    Each span has ``start`` and ``end`` (code point offsets, end exclusive), the ``rule`` index,
    ``kind``, ``role`` and ``linked``, which is true if a complementary match is within ``reach``
    characters with no blank line in between. Secrets complement identifiers and endpoints. Strong
    matches are always reported; weak matches only if linked. Null and empty texts have no spans.
    Returns one row per input row, even for null or duplicate IDs. Other columns are ignored.
    """
    keyed_docs = documents.select("doc_id", "text", document_key().alias("document"))
    # Every finding requires a strong match or a secret, so a cheap prefilter skips most documents.
    prefilter_pattern = "|".join(
        rule.pattern for rule in rules if rule.strong or rule.role == SECRET
    )
    candidates = keyed_docs.filter(F.col("text").rlike(prefilter_pattern))
    with stored_steps(documents.sparkSession) as store:
        spans = _link_nearby_matches(
            store(_extract_matches(candidates, [*rules, _SCOPE_BREAK])), reach
        )
        span = F.struct("start", "rule", "end", "kind", "role", "linked")
        findings = materialize(
            spans.filter("strong OR linked")
            .groupBy("document")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return keyed_docs.join(findings, "document", "left").select(
        "doc_id", spans.alias("spans")
    )


def _extract_matches(
    documents: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return each match that passes its rule's check, with its span and paragraph index (``scope``).

    Spark's regex extraction does not return offsets, so they are derived from the cumulative
    lengths of the matches and the gaps produced by splitting on the same pattern.
    """
    rule_window = Window.partitionBy("document", "rule").orderBy("turn")
    document_window = Window.partitionBy("document").orderBy("start")
    is_break = F.col("kind") == _SCOPE_BREAK.kind
    matches = F.concat(
        *(_match_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    return (
        documents.select("document", F.inline(matches))
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(rule_window).cast("int")
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_break).over(document_window))
        .filter(F.col("passes") & ~is_break)
        .select("document", "scope", "start", "end", "rule", "kind", "role", "strong")
    )


def _match_rule(rule_index: int, rule: CredentialRule) -> Column:
    def build_match_struct(entry: Column, match_index: Column) -> Column:
        rule_fields = {
            "rule": rule_index,
            "kind": rule.kind,
            "role": rule.role,
            "strong": rule.strong,
        }
        return F.struct(
            *(F.lit(value).alias(name) for name, value in rule_fields.items()),
            match_index.alias("turn"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            entry["match"].rlike(rule.check).alias("passes"),
        )

    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match")
    zipped = F.arrays_zip(F.split("text", rule.pattern).alias("gap"), matches)
    return F.transform(
        F.filter(zipped, lambda entry: entry["match"].isNotNull()), build_match_struct
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using an interval join over bins of ``reach`` characters.

    Matches that overlap a bin are first merged into one bounding interval per ``side`` (secret or
    non-secret). A match's search range is wider than a bin, so it overlaps that interval only if it
    overlaps an actual match. The join yields one row per match and bin regardless of match density.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = (F.col("start") - margin) / reach
        last_bin = (F.col("end") + margin) / reach
        return F.explode(F.sequence(F.floor(first_bin), F.floor(last_bin)))

    is_secret = F.col("role") == SECRET
    join_keys = ["document", "scope", "bin", "side"]
    bounding_intervals = (
        matches.withColumns({"bin": explode_bins(0), "side": is_secret})
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    is_near = (F.col("first") <= F.col("end") + reach) & (
        F.col("last") >= F.col("start") - reach
    )
    return (
        matches.withColumns({"bin": explode_bins(reach), "side": ~is_secret})
        .join(bounding_intervals, join_keys, "left")
        .groupBy(*matches.columns)
        .agg((F.count_if(is_near) > 0).alias("linked"))
    )
