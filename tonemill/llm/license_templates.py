"""Text templates for common licence notices."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. A match must include every word of ``required`` at least once.

    Notices for different licences often differ only in those words, such as a name or a version.
    One extra word, such as "Lesser" or "NoDerivs", can also change the licence, so a match must not
    insert words within ``name``, which must be part of ``text``.
    """

    license: str
    text: str
    required: str = ""
    name: str = ""


# Maps each SPDX identifier to the licence names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
}
# Creative Commons licence variants, the spellings of their conditions, and their editions.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_CONDITIONS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
_CC_EDITIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
_STOP_WORDS = {"the", "a", "license", "version", *map(str.lower, _CC_EDITIONS.values())}

# Standard licence texts and file headers, as published by their authors.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {variant} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
_GNU_VARIANTS = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.0": ("Library", "2"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_UNLICENSE = "This is free and unencumbered software released into the public domain."
# Titles at the start of full licence texts.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}


def _one_line_notices() -> Iterator[LicenseTemplate]:
    names = dict(_LICENSE_NAMES)
    for variant, (version, edition) in product(_CC_VARIANTS, _CC_EDITIONS.items()):
        spellings = map("-".join, product(*map(_CC_CONDITIONS.get, variant.split("-"))))
        names[f"CC-{variant}-{version}"] = [
            f"CC {variant} {version}",
            *(
                f"a Creative Commons {spelling} {version} {edition} License"
                for spelling in spellings
            ),
        ]
    for identifier, spellings in names.items():
        tag = f"SPDX-License-Identifier: {identifier}"
        yield LicenseTemplate(identifier, tag, tag, tag)
        for spelling, verb in product(spellings, ("Licensed", "Released")):
            words = spelling.split()
            keyword_indices = [
                i
                for i, word in enumerate(words)
                if word.lower().strip(",") not in _STOP_WORDS
            ]
            required = " ".join(["under", *(words[i] for i in keyword_indices)])
            name = " ".join(words[keyword_indices[0] : keyword_indices[-1] + 1])
            yield LicenseTemplate(
                identifier, f"{verb} under {spelling}", required, name
            )


def _gnu_headers() -> Iterator[LicenseTemplate]:
    for identifier, (variant, version) in _GNU_VARIANTS.items():
        text = _GNU.format(variant=variant, version=version)
        name = f"GNU {variant} General"
        yield LicenseTemplate(identifier, text, f"{name} {version}", name)


TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    *_gnu_headers(),
    *(
        LicenseTemplate(identifier, title, title, title)
        for identifier, title in _TITLES.items()
    ),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *_one_line_notices(),
)
