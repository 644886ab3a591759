"""Text templates for detecting licence notices."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Words are delimited by non-alphanumeric ASCII characters. Java regexes match a character list faster than ranges.
LICENCE_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def _tokenize_words(text: str) -> list[str]:
    return re.findall(LICENCE_WORD, text.lower())


@dataclass(frozen=True)
class Template:
    """A licence notice template. Key phrases, in square brackets, must match word for word; the rest may vary."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"the template for {self.label} needs a key phrase, and words in each"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize_words(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and the words of each key phrase."""
        matches = re.finditer(r"\[.*?]", self.wording)
        return [
            (
                len(_tokenize_words(self.wording[: match.start()])),
                _tokenize_words(match[0]),
            )
            for match in matches
        ]


# Phrases that identify a licence regardless of context.
BASE_PHRASES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Sentences from the standard notices of common licences.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template("epl-2", "under the terms of the [Eclipse Public License] [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "mit",
        """to [deal in the Software without restriction], including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or [sell copies of the Software], and to permit persons to whom the
        Software is furnished to do so""",
    ),
    Template(
        "apache-2",
        """Unless required by applicable law or agreed to in writing, [software distributed under the License] is
        distributed on an "AS IS" BASIS, [WITHOUT WARRANTIES OR CONDITIONS] OF ANY KIND, either express or implied""",
    ),
    Template(
        "bsd",
        """[Redistributions in binary form must reproduce] the above copyright notice, this list of conditions and the
        [following disclaimer] in the documentation and/or other materials provided with the distribution""",
    ),
    Template(
        "mpl-2",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://[mozilla.org/MPL/2.0]",
    ),
    Template(
        "unlicense",
        """[Anyone is free to copy, modify, publish], use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, [commercial or non-commercial], and by any means""",
    ),
    Template(
        "zlib",
        """[Permission is granted to anyone to use this software] for any purpose, including commercial applications,
        and to alter it and [redistribute it freely], subject to the following restrictions""",
    ),
    Template("bsl-1", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "gfdl",
        """Permission is granted to copy, distribute and/or modify this document under the terms of the
        [GNU Free Documentation License]""",
    ),
)

# Short names commonly used to cite each licence.
_LICENCE_ALIASES = {
    "mit": ["MIT licensed", "The MIT License (MIT)", "opensource.org/licenses/MIT"],
    "apache-2": ["Apache 2.0 License", "Apache License 2.0", "Apache License v2"],
    "bsd": [
        "BSD 2-Clause",
        "BSD 3-Clause",
        "2-Clause BSD",
        "3-Clause BSD",
        "BSD License",
    ],
    "isc": ["ISC License"],
    "mpl-2": ["MPL 2.0"],
    "cc0": ["creativecommons.org/publicdomain/zero"],
}
CITATIONS = tuple(
    Template(label, f"[{alias}]")
    for label, aliases in _LICENCE_ALIASES.items()
    for alias in aliases
)

_GNU_NAMES = {
    "gpl-2": "",
    "gpl-3": "",
    "lgpl-2.1": "Lesser",
    "lgpl-3": "Lesser",
    "agpl-3": "Affero",
}
_GNU_WORDINGS = (
    "[GNU {name} General Public License] [version {version}]",
    "[GNU {name} General Public License] [v{version}]",
    "[GNU {name} General Public License] as published by the Free Software Foundation, either [version {version}]",
    "[{initials}v{version}]",
    "[{initials} v{version}]",
    "[GNU {initials} version {version}]",
)
GNU_NOTICES = tuple(
    Template(
        label,
        wording.format(
            name=name, initials=label.partition("-")[0], version=label.partition("-")[2]
        ),
    )
    for label, name in _GNU_NAMES.items()
    for wording in _GNU_WORDINGS
)

_CC_TERMS = {
    "by": "",
    "by-sa": "ShareAlike",
    "by-nd": "NoDerivatives",
    "by-nc": "NonCommercial",
    "by-nc-sa": "NonCommercial-ShareAlike",
    "by-nc-nd": "NonCommercial-NoDerivatives",
}
_CC_VERSIONS = "1", "2", "3", "4"
# A name that is a prefix of another is ambiguous, so it only matches when followed by a version.
CC_NOTICES = tuple(
    Template(f"cc-{code}", f"[{name} {version}]")
    for code, terms in _CC_TERMS.items()
    for name in (
        f"CC {code}",
        f"Creative Commons Attribution {terms}",
        f"creativecommons.org/licenses/{code}",
    )
    for version in (
        _CC_VERSIONS
        if any(other.startswith(f"{code}-") for other in _CC_TERMS)
        else [""]
    )
)

_SPDX_IDS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
}
SPDX_TAGS = tuple(
    Template(label, f"[SPDX-License-Identifier: {tag}]")
    for tag, label in _SPDX_IDS.items()
)

TEMPLATES = (*BASE_PHRASES, *NOTICES, *CITATIONS, *GNU_NOTICES, *CC_NOTICES, *SPDX_TAGS)
