"""Templates for the text and standard notices of common licenses, in the markup syntax of `templates`."""

from millrace.llm.templates import Template

# Key phrases that suggest a license family wherever they appear in a document.
KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

_LICENSED_UNDER = "{licensed | licenced | released | distributed | published | available} under [the terms of] [the | a | an]"
_SPDX_TAG = "SPDX-License-Identifier:"
_LICENSE_WORD = "{license | licence}"

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this <software and associated
    documentation files>, to deal in the <software> without restriction, including without limitation the rights to
    use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <software>, and to permit
    persons to whom the <software is> furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
    copies or substantial portions of the {software | materials}.
    [The {software is | materials are} provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    {noninfringement | non-infringement}. In no event shall <the authors or copyright holders> be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
    connection with the {software | materials} or the use or other dealings in the {software | materials}.]
"""

_ISC = """
    Permission to use, copy, modify, {and | and/or} distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    [The software is provided "as is" and <the author> disclaims all warranties with regard to this software including
    all implied warranties of merchantability and fitness. In no event shall <the author> be liable for any special,
    direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
    whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use
    or performance of this software.]
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    [1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    [2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    [3.] {Neither the name of <holder> nor the names of its contributors may | The name of <holder> may not} be used
    to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    This software is provided [by <holder>] "as is" [and any {express | expressed} or implied warranties, including,
    but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
    In no event shall <holder> be liable for any direct, indirect, incidental, special, exemplary, or consequential
    damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits;
    or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or
    tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.]
"""

_APACHE_NOTICE = """
    [(the "License"); you may not use this <file> except in compliance with the License.
    [You may obtain a copy of the License at {http | https}://www.apache.org/licenses/LICENSE-2.0]]
"""

# (label, short name, full name, version strings) for each GNU license.
_GNU_LICENSES = (
    ("gpl-2.0", "GPL", "General Public License", ("2", "2.0")),
    ("gpl-3.0", "GPL", "General Public License", ("3", "3.0")),
    ("lgpl-2.1", "LGPL", "Lesser General Public License", ("2.1",)),
    ("lgpl-3.0", "LGPL", "Lesser General Public License", ("3", "3.0")),
    ("agpl-3.0", "AGPL", "Affero General Public License", ("3", "3.0")),
)

# Maps each Creative Commons license's short name to its full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-{NoDerivatives | NoDerivs}",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-{NoDerivatives | NoDerivs}",
}


def _build_version_markup(*versions: str) -> str:
    return (
        "{"
        + " | ".join(f"[version | v] {version} | v{version}" for version in versions)
        + "}"
    )


def _build_gnu_notice(
    short_name: str, full_name: str, versions: tuple[str, ...]
) -> str:
    publisher = "[as published by the Free Software Foundation] [either]"
    long_form = f"{{{full_name} | {short_name}}} {publisher} {_build_version_markup(*versions)} [of the License]"
    return f"{_LICENSED_UNDER} [GNU] {{{long_form} | {short_name}v{versions[0]}}}"


_MARKUP_BY_LICENSE = {
    "mit": (_MIT, f"{_LICENSED_UNDER} MIT {_LICENSE_WORD}"),
    "isc": (_ISC, f"{_LICENSED_UNDER} ISC {_LICENSE_WORD}"),
    "bsd-2-clause": (
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        f"{_LICENSED_UNDER} {{BSD 2-Clause | 2-Clause BSD}} [{_LICENSE_WORD}]",
    ),
    "bsd-3-clause": (
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        f"{_LICENSED_UNDER} {{BSD 3-Clause | 3-Clause BSD}} [{_LICENSE_WORD}]",
    ),
    "apache-2.0": (
        f"{_LICENSED_UNDER} Apache [{_LICENSE_WORD}] {_build_version_markup('2.0')} [{_LICENSE_WORD}] {_APACHE_NOTICE}",
    ),
    "mpl-2.0": (
        f"{{{_LICENSED_UNDER} | subject to the terms of the}} Mozilla Public License {_build_version_markup('2.0')}",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0-1.0": (f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0] [Universal]",),
    **{
        label: (_build_gnu_notice(*notice_args),)
        for label, *notice_args in _GNU_LICENSES
    },
    **{
        f"cc-{short_name}-{version}": (
            f"{_LICENSED_UNDER} {{CC {short_name} | Creative Commons {full_name}}} {version} [International]",
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

# Labels are lowercase SPDX identifiers, so each license is also matched by its SPDX tag.
LICENSE_TEMPLATES = tuple(
    Template(label, markup)
    for label, variants in _MARKUP_BY_LICENSE.items()
    for markup in (*variants, f"{_SPDX_TAG} {label}")
)
