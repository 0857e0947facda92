"""Column expressions for parsing URLs and HTML."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.frames import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HIDDEN_HTML_PATTERN = r"(?is)<(?:!--.*?(?:-->|$)|script\b.*?(?:</script\s*>|$)|style\b.*?(?:</style\s*>|$))"

# HTML elements that start or end a line of text.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|"
    "ol|p|pre|section|table|td|th|title|tr|ul"
)

# Common HTML entities. `&amp;` comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or missing `://`."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`. Empty if the URL is null or missing `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the host, path (`/` if empty) and query, dropping the scheme and fragment. Null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve `link` against `base_url`. Null if the link is empty, fragment-only or a URI such as `mailto:`."""
    origin = F.regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    path = extract_path(base_url)
    directory = F.regexp_extract(path, r"^(.*)/", 1)
    absolute_path = F.when(link.startswith("/"), link).otherwise(
        F.concat(directory, F.lit("/"), link)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), F.lit(None))
        .when(
            link.startswith("//"), F.concat(F.substring_index(base_url, "//", 1), link)
        )
        .when(link.startswith("?"), F.concat(origin, path, link))
        .otherwise(F.concat(origin, _remove_dot_segments(absolute_path)))
    )


def strip_hidden_html(html: Column) -> Column:
    """Remove comments, scripts and styles from `html`. An unclosed one extends to the end of the document."""
    return F.regexp_replace(html, _HIDDEN_HTML_PATTERN, "")


def extract_canonical_link(html: Column) -> Column:
    """Return the `href` of the first `<link rel="canonical">`, or an empty string."""
    tag = F.regexp_extract(
        html, r"""(?i)<link(?=\s)[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>""", 0
    )
    return _extract_link(r"\shref", tag)


def extract_refresh_link(html: Column) -> Column:
    """Return the redirect target of the first `<meta http-equiv="refresh">`, or an empty string."""
    tag = F.regexp_extract(
        html, r"""(?i)<meta(?=\s)[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>""", 0
    )
    return _extract_link(r"\burl", tag)


def extract_visible_text(html: Column) -> Column:
    """Return a page's visible text, with one trimmed line per block element and no empty lines."""
    html_with_newlines = F.regexp_replace(
        strip_hidden_html(html), rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*>", "\n"
    )
    text = F.regexp_replace(html_with_newlines, r"<[A-Za-z/!?][^<>]*>", "")

    def clean_line(line: Column) -> Column:
        decoded = reduce(
            lambda acc, entity: F.replace(acc, *map(F.lit, entity)),
            _HTML_ENTITIES.items(),
            line,
        )
        return F.btrim(
            F.when(line.contains("&"), decoded).otherwise(line), F.lit(" \t\r")
        )

    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), clean_line), ""), "\n"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _extract_link(attribute_pattern: str, tag: Column) -> Column:
    link = F.regexp_extract(
        tag, rf"""(?i){attribute_pattern}\s*=\s*["']?\s*([^"'\s>]*)""", 1
    )
    return F.replace(link, F.lit("&amp;"), F.lit("&"))


def _remove_dot_segments(link: Column) -> Column:
    """Resolve the `.` and `..` path segments of a link that starts with `/`."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_extract(path, r"^(.*)/", 1)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    path = F.regexp_replace(
        F.regexp_extract(link, r"^/([^?#]*)", 1), r"(?<![^/])\.\.?$", "$0/"
    )
    return F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), apply_segment),
        F.regexp_extract(link, r"[?#].*", 0),
    )
