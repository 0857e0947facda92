"""Parser for SPDX License List template markup, so that its published templates can be used for licence matching."""

import re
from pathlib import Path

from millrace.llm.templates import Template, tokenize_words

_TEMPLATE_SUFFIX = ".template.txt"
_RULE_PATTERN = re.compile(
    r"(<<(?:beginOptional|endOptional|var)\b.*?>>(?!>))", re.DOTALL
)
_VARIABLE_PATTERN = re.compile(
    r'original="(.*)";\s*match="(.*?)"\s*(?:;|>>$)', re.DOTALL
)
_CHOICE_PATTERN = re.compile(r"[\w\s|,'/-]+")
_WILDCARD_PATTERN = re.compile(r"(?<!\\)\.(?:[*+]|\{\d+,(\d*)\})")
_SEPARATOR_PATTERN = re.compile(r"""(?:\\[s\W]|[\s,:;'"/-])[*+?]?""")
_GROUP_TOKEN_MAP = {"(": "{", "(?:": "{", "|": "|", ")": "}", ")?": "|}"}
# Matches wildcards, separators, whole words whose last letter may be optional, and groups that do not split a word.
_REGEX_TOKEN_PATTERN = re.compile(
    rf"{_WILDCARD_PATTERN.pattern}\??|{_SEPARATOR_PATTERN.pattern}|\w++\??+(?![\w(]|\)\??[\w(])|\((?:\?:)?|\)\??|\|"
)


def read_spdx_templates(folder: str) -> list[Template]:
    """Read the `NAME.template.txt` files in a local `folder`, labelling each with its lowercased `NAME`."""
    paths = sorted(Path(folder).glob(f"*{_TEMPLATE_SUFFIX}"))
    if not paths:
        raise FileNotFoundError(f"{folder} holds no *{_TEMPLATE_SUFFIX} files")
    return [
        parse_spdx_template(
            path.name.removesuffix(_TEMPLATE_SUFFIX).lower(), path.read_text("utf-8")
        )
        for path in paths
    ]


def parse_spdx_template(label: str, markup: str) -> Template:
    """Translate `<<beginOptional>>`, `<<endOptional>>` and `<<var>>` rules, assuming they fall on word boundaries.

    Variables before the first mandatory word or after the last, such as a copyright line, are dropped. Matches are
    unanchored, so these variables would only extend a match into the surrounding text.
    """
    parts = []
    variable_indices = set()
    mandatory_indices = []
    optional_depth = 0
    for index, part in enumerate(_RULE_PATTERN.split(markup)):
        if part.startswith("<<var"):
            parts.append(_translate_variable(part))
            variable_indices.add(index)
        elif part.startswith("<<beginOptional"):
            parts.append("[")
            optional_depth += 1
        elif part.startswith("<<endOptional"):
            parts.append("]")
            optional_depth -= 1
        else:
            parts.append(" ".join(tokenize_words(part)))
            if parts[-1] and not optional_depth:
                mandatory_indices.append(index)
    if not mandatory_indices:
        raise ValueError(f"the template for {label} has no mandatory words")
    dropped_indices = {
        index
        for index in variable_indices
        if not mandatory_indices[0] < index < mandatory_indices[-1]
    }
    return Template(
        label,
        " ".join(
            part for index, part in enumerate(parts) if index not in dropped_indices
        ),
    )


def _translate_variable(rule: str) -> str:
    """Translate a `<<var>>` rule into template markup.

    Literal alternatives and wildcards keep their meaning. Any other pattern becomes a wildcard limited to the word
    count of the original text.
    """
    if not (fields := _VARIABLE_PATTERN.search(rule)):
        raise ValueError(f"a variable needs an original and a match: {rule}")
    original_words = tokenize_words(fields[1])
    pattern = fields[2]
    if _CHOICE_PATTERN.fullmatch(pattern):
        return f"{{{pattern}}}"
    if _WILDCARD_PATTERN.search(pattern):
        return (
            f"{{{' '.join(original_words)} | {_translate_wildcard_pattern(pattern)}}}"
        )
    return f"<variable:{len(original_words)}>" if original_words else "[<variable:1>]"


def _translate_wildcard_pattern(pattern: str) -> str:
    """Translate a regex containing a wildcard, falling back to an unbounded wildcard if it cannot be tokenized."""
    tokens = [match[0] for match in _REGEX_TOKEN_PATTERN.finditer(pattern)]
    return (
        " ".join(map(_translate_regex_token, tokens))
        if "".join(tokens) == pattern
        else "[<variable>]"
    )


def _translate_regex_token(part: str) -> str:
    if wildcard_match := _WILDCARD_PATTERN.match(part):
        markup = (
            f"<variable:{wildcard_match[1]} characters>"
            if wildcard_match[1]
            else "<variable>"
        )
        return f"[{markup}]" if part.startswith((".*", ".{0,")) else markup
    if part in _GROUP_TOKEN_MAP:
        return _GROUP_TOKEN_MAP[part]
    if _SEPARATOR_PATTERN.fullmatch(part):
        return ""
    return f"{{{part[:-1]} | {part[:-2]}}}" if part.endswith("?") else part
