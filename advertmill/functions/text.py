"""Clean and normalize free text, labels, IDs and tag lists."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName

UNKNOWN = "Unknown"
TAG_SEPARATOR = ":"

# Unicode whitespace and the four ASCII separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Java matches individually listed characters with a lookup table. Excluding them before checking
# the Unicode category halves the scan time on mostly English text.
_ASCII_WORD = string.ascii_letters + string.digits + "_"
_NON_WORD = rf"[[^{_ASCII_WORD}]&&[^\p{{L}}\p{{N}}]]"
_PUNCTUATION = rf"[[^{_ASCII_WORD} ]&&[^\p{{L}}\p{{N}}{WHITESPACE_CHARS}]]"
_OTHER_WHITESPACE = f"[[^ -~]&&[{WHITESPACE_CHARS}]]"


def coalesce_unknown(text: ColumnOrName) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and collapse non-word runs to a space, untrimmed: 'Café, A/B.' -> 'café a b '."""
    return F.lower(F.regexp_replace(text, f"{_NON_WORD}++", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize into lowercase words after removing punctuation, so 'A/B' becomes the token 'ab'.

    The result may contain empty tokens. Java splits fastest on a single literal character, so each
    whitespace character is replaced with a space and consecutive spaces are not collapsed.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(text, _PUNCTUATION, ""), _OTHER_WHITESPACE, " "
    )
    return F.split(F.lower(cleaned), " ")


def has_non_word_character(text: ColumnOrName) -> Column:
    """Check whether a string contains anything other than letters, numbers and underscores."""
    return F.regexp_like(text, F.lit(_NON_WORD))


def label_search_term(term: ColumnOrName) -> Column:
    """Format a search term for display: 'KPI-Officer' -> 'Kpi officer', null -> 'Unknown'."""
    return capitalize(F.replace(coalesce_unknown(term), F.lit("-"), F.lit(" ")))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def normalize_work_type(work_type: ColumnOrName) -> Column:
    """Return 'Mixed' for a comma-separated list, otherwise the lowercase type. Null stays null."""
    return F.when(F.contains(work_type, F.lit(",")), "Mixed").otherwise(
        F.lower(work_type)
    )


def slug(text: ColumnOrName) -> Column:
    """Lowercase and replace each space with a hyphen, without trimming or escaping."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("-"))


def digits_as_long(text: ColumnOrName) -> Column:
    """Cast a string of 1 to 18 digits to bigint; return null for any other input."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,18}\z")).cast("bigint")


def displayed_count(text: ColumnOrName) -> Column:
    """Parse a formatted count such as ' 1,234 '; return null for any other input."""
    pattern = rf"\A[{WHITESPACE_CHARS}]*+([0-9]{{1,18}})[{WHITESPACE_CHARS}]*+\z"
    return F.regexp_extract(F.replace(text, F.lit(",")), pattern, 1).try_cast("bigint")


def job_id_in_link(link: ColumnOrName) -> Column:
    """Extract the advert ID between a URL's first '/job/' and its query string, or return null."""
    return digits_as_long(F.regexp_extract(link, r"/job/([^?]*)", 1))


def tag_list(tags: ColumnOrName, separator: str = TAG_SEPARATOR) -> Column:
    """Split a tag string into trimmed, non-empty labels in order. Null returns an empty array."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    pattern = rf"[^{escaped_sep}{WHITESPACE_CHARS}](?:[^{escaped_sep}]*[^{escaped_sep}{WHITESPACE_CHARS}])?"
    return F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit(pattern), 0)


def split_tags(tags: ColumnOrName, separator: str = TAG_SEPARATOR) -> Column:
    """Split a tag string into distinct labels."""
    return F.array_distinct(tag_list(tags, separator))


def join_tags(labels: ColumnOrName, separator: str = TAG_SEPARATOR) -> Column:
    """Deduplicate labels and join them in code point order. An empty or null array returns ''."""
    return F.concat_ws(separator, F.sort_array(F.array_distinct(labels)))


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic hash key that distinguishes null from '' and is delimiter-safe."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
