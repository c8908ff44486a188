"""Name, path and URL rules as Spark Column expressions.

Everything here runs JVM-side.  Spark SQL has no Unicode normalisation
function, so accent folding calls ICU4J's NFKD decomposition (bundled with
Spark) through `java_method`, then removes combining marks with a character
class derived from Python's `unicodedata` (general category Mn), so that both
sides of the library agree on what a combining mark is.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions the readers accept, lower-cased, with their dot.
SUPPORTED_EXTENSIONS = [".csv", ".xlsx", ".xls", ".ods", ".zip"]
# Extensions of tabular files (everything supported except archives).
TABULAR_EXTENSIONS = [".csv", ".xlsx", ".xls", ".ods"]
# Word whose presence in a file stem marks a data dictionary.
DICTIONARY_WORD = "dicionario"
# Group used when a name yields no token.
NO_GROUP = "SEM_GRUPO"
# URL schemes a source may use.
ALLOWED_SCHEMES = ["http", "https", "ftp"]

_URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"
_NOT_ALNUM_RUN = r"[^\p{L}\p{N}]+"


def fold_text(text: str | None) -> str | None:
    """Python twin of `fold_accents`, for code that already runs inside a task."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


@lru_cache(maxsize=1)
def combining_mark_class() -> str:
    """Java regex class of every code point of general category Mn (per Python's tables).

    Java's `\\p{Mn}` covers most of them; the few marks added to Unicode after
    the JVM's tables are listed explicitly, found by asking the JVM once.
    """
    from pyspark import SparkContext

    marks = [cp for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Mn"]
    extra = marks
    sc = SparkContext._active_spark_context
    if sc is not None:
        jchar = sc._jvm.java.lang.Character
        non_spacing = 6  # java.lang.Character.NON_SPACING_MARK
        extra = [cp for cp in marks if jchar.getType(cp) != non_spacing]
    ranges, start, prev = [], None, None
    for cp in extra:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            ranges.append((start, prev))
            start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    body = "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return "[\\p{Mn}" + body + "]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """NFKD-decompose and drop combining marks (category Mn); null stays null."""
    v = col_(c)
    nfkd = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), v, F.lit(True))
    return F.when(v.isNotNull(), F.regexp_replace(nfkd, combining_mark_class(), ""))


def strip_blanks(c: Column | str) -> Column:
    """Trim surrounding white space of any kind (not only spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def slugify(c: Column | str) -> Column:
    """Accent-free, non-alphanumeric runs collapsed to `_`, trimmed; null if empty."""
    s = F.regexp_replace(fold_accents(c), _NOT_ALNUM_RUN, "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s != "", s)


def group_label(group: Column | str) -> Column:
    """Upper-case slug naming a group's output; `SEM_GRUPO` when empty."""
    return F.coalesce(F.upper(slugify(group)), F.lit(NO_GROUP))


def output_name(group: Column | str) -> Column:
    return F.concat(F.lit("mescla_"), group_label(group), F.lit(".csv"))


def base_name(path: Column | str) -> Column:
    """Last `/`-separated segment (empty for a folder path)."""
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def extension(name: Column | str) -> Column:
    """Last extension with its dot, lower-cased; empty when no dot follows the first character."""
    return F.lower(F.regexp_extract(col_(name), r"^.+(\.[^.]*)$", 1))


def stem(name: Column | str) -> Column:
    """Name without its last extension."""
    n = col_(name)
    return F.when(n.rlike(r"^.+\.[^.]*$"), F.regexp_extract(n, r"^(.+)\.[^.]*$", 1)).otherwise(n)


def is_supported(name: Column | str) -> Column:
    return extension(name).isin(SUPPORTED_EXTENSIONS)


def is_dictionary_name(name: Column | str) -> Column:
    """True when the accent-folded, lower-cased stem contains the dictionary word."""
    return F.lower(fold_accents(stem(name))).contains(DICTIONARY_WORD)


def merge_group_key(name: Column | str, default_group: Column | str | None = None) -> Column:
    """Group of a file from its name, unless a non-empty default group is given.

    Tokens are the accent-folded stem split on `-` and `_`.  Four or more
    tokens starting with `pda` and ending in six digits give
    token2_token3_YYYY (months roll up into years); otherwise the last token.
    """
    tokens = F.array_remove(F.split(fold_accents(stem(name)), "[-_]"), "")
    n = F.size(tokens)
    last = F.try_element_at(tokens, F.lit(-1))
    pda = (
        (n >= 4)
        & (F.lower(F.try_element_at(tokens, F.lit(1))) == "pda")
        & last.rlike(r"^[0-9]{6}$")
    )
    rule = (
        F.when(n == 0, F.lit(NO_GROUP))
        .when(
            pda,
            F.upper(F.concat_ws("_", F.try_element_at(tokens, F.lit(2)), F.try_element_at(tokens, F.lit(3)), F.substring(last, 1, 4))),
        )
        .otherwise(F.upper(last))
    )
    if default_group is None:
        return rule
    d = col_(default_group)
    return F.when(d.isNotNull() & (d != ""), d).otherwise(rule)


def url_scheme(url: Column | str) -> Column:
    s = F.regexp_extract(col_(url), _URL_RE, 1)
    return F.when(s != "", F.lower(s))


def url_authority(url: Column | str) -> Column:
    u = col_(url)
    return F.when(u.rlike(_URL_RE), F.regexp_extract(u, _URL_RE, 2))


def url_path(url: Column | str) -> Column:
    """Path without query and fragment, as written (not decoded)."""
    u = col_(url)
    return F.when(u.rlike(_URL_RE), F.regexp_extract(u, _URL_RE, 3))


def percent_decode(c: Column | str) -> Column:
    """Percent-decode without turning `+` into a space."""
    return F.coalesce(F.try_url_decode(F.replace(col_(c), F.lit("+"), F.lit("%2B"))), col_(c))


def path_parts(url: Column | str) -> Column:
    """Struct of scheme, host, port, path, name, stem and extension of a URL.

    FTP paths are percent-decoded; HTTP paths are kept as written.
    """
    auth = url_authority(url)
    hostport = F.regexp_extract(auth, r"^(?:[^@]*@)?(.*)$", 1)
    host = F.regexp_extract(hostport, r"^(\[[^\]]*\]|[^:]*)", 1)
    port = F.regexp_extract(hostport, r"^(?:\[[^\]]*\]|[^:]*):([0-9]+)$", 1)
    scheme = url_scheme(url)
    raw_path = url_path(url)
    path = F.when(scheme == "ftp", percent_decode(raw_path)).otherwise(raw_path)
    name = base_name(path)
    return F.struct(
        scheme.alias("scheme"),
        F.when(auth.isNotNull(), host).alias("host"),
        F.when(port != "", port.cast("int")).alias("port"),
        path.alias("path"),
        name.alias("name"),
        stem(name).alias("stem"),
        extension(name).alias("extension"),
    )


def source_kind(url: Column | str) -> Column:
    """zip, tabular, ftp_folder, http_page or rejected, for a trimmed URL.

    The scheme must be http, https or ftp; then the lower-cased last extension
    of the path decides, and only without one does the scheme pick folder or page.
    """
    scheme = url_scheme(url)
    ext = extension(base_name(url_path(url)))
    return (
        F.when(scheme.isNull() | ~scheme.isin(ALLOWED_SCHEMES), F.lit("rejected"))
        .when(ext == ".zip", F.lit("zip"))
        .when(ext.isin(TABULAR_EXTENSIONS), F.lit("tabular"))
        .when(scheme == "ftp", F.lit("ftp_folder"))
        .otherwise(F.lit("http_page"))
    )
