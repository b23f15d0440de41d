"""Detect secrets, including multi-part credentials whose parts must occur together.

A user name, a short password or a database address is harmless alone and common in ordinary text.
These weak matches are reported only when an interval join finds a complementary match nearby and in
the same scope. A scope ends at a blank line, a ``[section]`` header or a ``---`` line.

The text is read once. Only match lengths and the gaps between matches are passed downstream.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.frames import select_with_carried_columns, carried, materialize
from reelmill.llm.text import extract_matches, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one part of a credential. It must not match the empty string.

    Matches of a ``strong`` pattern are reported on their own. A match that fails the ``check``
    regex is dropped, and its span is not searched again for the same pattern.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}+)",
        strong=True,
        check=f"^[A-Za-z_]+{_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{12}}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", strong=True),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?=[ulca])(?:user(?:_?name|_?id)?|login|client_?id|account_?(?:id|name|sid)){_ASSIGNMENT_OPERATOR}"
        r"[\w.@-]{3,}",
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?=[ps])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_?key)?){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}""",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern("url_login", SECRET, r"://[^\s/:@]+:[^\s/@]+@"),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"(?=[hsfpmrajl])(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?"
        r"""|ldaps?|jdbc:[a-z]+)://[^\s"'<>]+""",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?=[hse])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]{{3,}}",
    ),
)
_SCOPE_END = CredentialPattern(
    "scope_end", "", r"\n[ \t\r]*(?=\n|\[[^\]\n]+\][ \t\r]*\n|---)"
)


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    max_gap: int = 256,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns and a ``secrets`` array for each row.

    Each entry has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``role`` and
    ``linked``. A match is linked if its scope has a complementary match within ``max_gap``
    characters: a secret complements an identifier or an endpoint, and vice versa. Strong matches
    are always reported, weak matches only if linked. Entries are sorted by start, with ties broken
    by the order of ``parts``.

    Null and empty texts have no entries. Ids are ignored, and duplicate rows get the same result.
    """
    patterns = [*parts, _SCOPE_END]
    # Materialize so the generated row ids stay stable if later stages are recomputed.
    scanned = materialize(
        docs.select(
            carried(carry),
            F.monotonically_increasing_id().alias("row"),
            F.array(*(_match_lengths(pattern) for pattern in patterns)).alias(
                "matches"
            ),
        ),
        "credential_matches",
    )
    # Force a merge join: Spark would broadcast based on disk size, which is far below memory size.
    matches = materialize(_locate_matches(scanned, patterns), "credential_parts").hint(
        "merge"
    )
    entry = F.struct("start", "part", "end", "kind", "role", "linked")
    entries_by_row = (
        _link_nearby_matches(matches, max_gap)
        .filter(F.col("strong") | F.col("linked"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    secrets = F.coalesce(
        F.transform("entries", lambda x: x.dropFields("part")), F.array()
    )
    with_entries = scanned.join(entries_by_row.hint("merge"), "row", "left")
    return select_with_carried_columns(
        with_entries.withColumn("secrets", secrets), ["secrets"]
    )


def _match_lengths(part: CredentialPattern) -> Column:
    """Return each match's length, preceding gap length, and whether it passes the check."""
    gaps = F.split(text_or_empty(), part.pattern)
    lengths = F.zip_with(
        extract_matches(text_or_empty(), part.pattern),
        gaps,
        lambda match, gap: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(part.check).alias("passes"),
        ),
    )
    # Most texts have no match, so this guard scans them once instead of twice.
    return F.when(text_or_empty().rlike(part.pattern), lengths)


def _locate_matches(
    scanned: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with its offsets and scope index."""
    pattern_window = Window.partitionBy("row", "part").orderBy("turn")
    document_window = Window.partitionBy("row").orderBy("start")
    pattern_columns = {
        name: F.lit([getattr(pattern, name) for pattern in patterns])[F.col("part")]
        for name in ("kind", "role", "strong")
    }
    is_scope_end = F.col("part") == patterns.index(_SCOPE_END)
    return (
        scanned.select("row", F.posexplode("matches").alias("part", "of_part"))
        .select("row", "part", F.posexplode("of_part").alias("turn", "match"))
        .select("row", "part", "turn", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(pattern_window))
        .filter("passes")
        .select("row", "part", (F.col("end") - F.col("length")).alias("start"), "end")
        .withColumn("scope", F.count_if(is_scope_end).over(document_window))
        .filter(~is_scope_end)
        .withColumns(pattern_columns)
    )


def _link_nearby_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Add the ``linked`` flag using a binned interval join.

    Matches are compared only within bins of about ``max_gap`` characters. Each bin holds few
    matches, so the cost per match stays constant even for a text full of credentials.
    """

    def explode_bins(margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        bins = F.sequence(*(F.floor(bound / (max_gap + 1)) for bound in bounds))
        return matches.withColumn("stretch", F.explode(bins))

    join_keys = ["row", "scope", "stretch"]
    other = F.col("other")
    candidates = explode_bins(max_gap).select(
        F.struct(*join_keys, "role", "start", "end").alias("other")
    )
    join_conditions = [
        *(F.col(name) == other[name] for name in join_keys),
        (F.col("role") == SECRET) != (other["role"] == SECRET),
        other["start"] - F.col("end") <= max_gap,
        F.col("start") - other["end"] <= max_gap,
    ]
    match_keys = ["row", "part", "start"]
    linked = (
        explode_bins(0)
        .join(candidates, join_conditions, "left_semi")
        .select(*match_keys)
        .distinct()
    )
    flagged = matches.join(linked.withColumn("linked", F.lit(True)), match_keys, "left")
    return flagged.fillna({"linked": False})
