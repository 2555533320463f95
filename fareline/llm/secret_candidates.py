"""Extract candidate credentials and the features that separate them from false positives, using only Spark SQL."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Matches a value of 8+ characters after "=" or ":", a URL password, or 16+ characters from the Base64 alphabets.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:"""
    r"""(?=[^\s"'`,;<>@]{8})(?<=[:=][ \t]{0,2}["']?)(?!//)(?:[^\s"'`,;<>@]{8,}+(?=@[\w.-]+[:/])|[^\s"'`,;<>]{8,}+)"""
    r"""|(?<=[:=][ \t]{0,2}["'])[^\s"']{8,}+"""
    r"""|[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}(?![^\s,;]))?)"""
)

# Words that are common in identifiers, placeholders and prose.
DICTIONARY = tuple(
    "access account action admin and api app application auth base build cache change check class client code config "
    "connection content context control create data database default demo description dev document dummy element "
    "enter env environment error event example factory fake false field file for form format from function get "
    "handler header here host http image index info ing input insert instance inter item key length level line list "
    "load local log main manager map message method model module name new node none not null number object option "
    "output page param pass password path placeholder port private process production project property provider "
    "public query read redacted replace request resource response result sample secret server service session set "
    "setting source state status store string system table test text the this time tion todo token true type "
    "update url user util value variable version view with word work write your".split()
)
# Keyword and path patterns that help classify a candidate.
CREDENTIAL_WORDS = "api|auth|bearer|credential|key|pass|pwd|secret|token"
BENIGN_WORDS = r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha\d*\b|(?<![a-z])(?:g|u)?u?id\b|version"
PLACEHOLDER_WORDS = (
    "change.?me|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
)
TEST_PATHS = r"(?:^|[/._-])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|spec|tests?)(?:$|[/._-])"
CONFIG_PATHS = (
    r"config|credential|deploy|secret|settings|\.(?:env|ini|properties|toml|ya?ml)$"
)
GENERATED_PATHS = r"lock|node_modules|vendor|\.(?:log|map|min\.js|sum)$"

CONTEXT_CHARACTERS = 40

_MARKER = "\0"


def find_candidates(
    documents: DataFrame,
    id_col: str = "doc_id",
    path_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate: document ID, path, start, end, value, and the text before and after it.

    Offsets are in code points and the end is exclusive. Only candidates are shuffled, to compute their offsets.
    A null path becomes an empty string, null text has no candidates, and candidates from duplicate rows are
    deduplicated. A null ID is treated like any other ID. Texts are searched in full, other columns are ignored,
    and empty input produces no rows.
    """
    delimited = F.regexp_replace(
        F.replace(F.col(text_col), F.lit(_MARKER), F.lit(" ")),
        CANDIDATE_PATTERN,
        f"{_MARKER}$0{_MARKER}",
    )
    path = F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    # Gaps and candidates alternate, beginning and ending with a gap.
    parts = F.split(delimited, _MARKER)
    split_docs = documents.select(
        id_col,
        path.alias("path"),
        F.xxhash64(text_col).alias("text_key"),
        parts.alias("parts"),
    )

    def build_candidate(value: Column, index: Column) -> Column:
        gap = F.get("parts", index - 1)
        fields = {
            "index": index,
            "value": value,
            "advance": F.length(gap) + F.length(value),
            "before": F.right(gap, F.lit(CONTEXT_CHARACTERS)),
            "after": F.left(F.get("parts", index + 1), F.lit(CONTEXT_CHARACTERS)),
        }
        return F.when(
            index % 2 == 1,
            F.struct(*(field.alias(name) for name, field in fields.items())),
        )

    candidates = F.array_compact(F.transform("parts", build_candidate))
    exploded = split_docs.select(
        id_col, "path", "text_key", F.inline(candidates)
    ).distinct()
    end = F.sum("advance").over(
        Window.partitionBy(id_col, "path", "text_key").orderBy("index")
    )
    start = end - F.length("value")
    return exploded.select(
        id_col,
        "path",
        start.alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )


def candidate_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Return numeric feature expressions, keyed by name, over the value, before, after and path columns."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    lowercased = F.lower(value)
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    preceding_words = F.regexp_extract(F.lower(before), r"((?:\w+\W+)?\w+)\W*$", 1)
    unused_characters = F.call_function(
        "translate", F.lit(string.printable), value, F.lit("")
    )

    def match_coverage(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def match_rate(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    features = {
        "length": length,
        "digit_share": match_coverage(value, "[0-9]"),
        "upper_case_share": match_coverage(value, "[A-Z]"),
        "symbol_share": match_coverage(value, "[^A-Za-z0-9]"),
        "hexadecimal_share": match_coverage(lowercased, "[0-9a-f]"),
        "different_characters": len(string.printable) - F.length(unused_characters),
        "class_transitions": match_rate(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_transitions": match_rate(
            lowercased, "[a-z](?=[0-9])|[0-9](?=[a-z])"
        ),
        "vowel_transitions": match_rate(lowercased, "[a-z&&[^aeiou]][aeiou]"),
        "repeat_transitions": match_rate(value, r"(.)(?=\1)"),
        "dictionary_coverage": match_coverage(lowercased, dictionary_pattern),
        "test_path": F.lower(path).rlike(TEST_PATHS),
        "config_path": F.lower(path).rlike(CONFIG_PATHS),
        "generated_path": F.lower(path).rlike(GENERATED_PATHS),
        "assigned": before.rlike(r"""[:=][ \t]*["']?\z"""),
        "after_credential_word": preceding_words.rlike(CREDENTIAL_WORDS),
        "after_innocent_word": preceding_words.rlike(BENIGN_WORDS),
        "placeholder_word": lowercased.rlike(PLACEHOLDER_WORDS),
        "before_host": after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
