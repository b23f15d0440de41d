"""Templates for common license notices."""

import re
from dataclasses import dataclass

# In lowercased text, a word is a run of lowercase ASCII letters, digits or non-ASCII characters.
# List separators individually: Java uses a lookup table for characters but tests ranges one by one.
_SEPARATORS = [
    code for code in range(128) if not (chr(code).islower() or chr(code).isdigit())
]
LICENSE_WORD = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """The text of a license notice, with its required key phrases in square brackets.

    A passage matches if it contains every key phrase verbatim, and at least ``min_coverage`` of the
    template's words appear within ``slack`` words of their expected positions.
    """

    label: str
    wording: str
    min_coverage: float = 0.7
    slack: int = 3

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"The template {self.wording!r} needs a [key phrase] with words"
            )

    @property
    def words(self) -> list[str]:
        """All words in the template, in order."""
        return _tokenize(self.wording)

    @property
    def key_phrases(self) -> list[range]:
        """The index range of each key phrase in ``words``."""
        return [
            range(*(len(_tokenize(self.wording[:offset])) for offset in phrase.span()))
            for phrase in re.finditer(r"\[[^]]*]", self.wording)
        ]

    @property
    def key_words(self) -> list[str]:
        """The words of all key phrases. A matching text must contain every one."""
        words = self.words
        return [words[position] for phrase in self.key_phrases for position in phrase]


# Phrases that name a license explicitly. They must match verbatim.
SHORT_PHRASES = (
    Template("mit", "[under the MIT license]", slack=0),
    Template("apache-2", "[Apache License, Version 2]", slack=0),
    Template("cc-by-nc", "[CC BY-NC]", slack=0),
)

# Standard notices, and the opening grant clauses of licenses that are included in full.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("apache-2", "www.[apache.org/licenses/LICENSE-2.0]"),
    Template("gpl-2", "under the [GNU General Public License], [version 2]"),
    Template("gpl-3", "under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template(
        "cc-by", "under a [Creative Commons Attribution 4.0] International License"
    ),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "[CC BY-ND] 4.0"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
