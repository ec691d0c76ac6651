"""Default templates matched by `licenses`: common statements, standard notices and full license texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license, which is named by its SPDX identifier if it has one.

    `naming` lists the phrases that distinguish this license from similar ones. A match must contain them verbatim.
    """

    license: str
    text: str
    naming: tuple[str, ...] = ()


# The published texts of short licenses, and the standard file header notices of longer ones.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}

_IDENTIFYING_PHRASES = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-3-Clause": ("endorse or promote",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
}

# Common ways to refer to a license in prose.
_STATEMENTS = {
    "All-Rights-Reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "ISC": ["ISC License", "License: ISC"],
    "MIT": ["MIT License", "License: MIT"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
}
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2", "2.1", "3"]),
}
_CC_TERMS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "No Derivatives", "NoDerivs"],
    "SA": ["ShareAlike", "Share Alike"],
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]
# Contexts in which a short name such as "GPLv3" counts as a license statement.
_SHORT_NAME_FORMATS = [
    "License: {}",
    "Licensed {}",
    "under {}",
    "under the {}",
    "{} License",
]


def _build_statement_templates(license_id: str, texts: Iterable[str]) -> list[Template]:
    """Build templates for short license statements, using each entire statement as its identifying phrase."""
    return [Template(license_id, text, (text,)) for text in texts]


def _generate_template_variants() -> Iterator[Template]:
    yield from (
        Template(name, text, _IDENTIFYING_PHRASES.get(name, ()))
        for name, text in _LICENSE_TEXTS.items()
    )
    for name, statements in _STATEMENTS.items():
        yield from _build_statement_templates(name, statements)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            notice = _GNU_NOTICE.format(name=name, version=version)
            yield Template(license_id, notice, (name, f"version {version} of"))
            yield from _build_statement_templates(
                license_id, [f"{name}, version {version}", f"{name} v{version}"]
            )
            yield from _build_statement_templates(
                license_id,
                (fmt.format(f"{family}v{version}") for fmt in _SHORT_NAME_FORMATS),
            )
    for terms, version in itertools.product(_CC_LICENSES, _CC_VERSIONS):
        spellings = itertools.product(*(_CC_TERMS[term] for term in terms.split("-")))
        texts = [f"Creative Commons {'-'.join(words)} {version}" for words in spellings]
        texts += [fmt.format(f"CC {terms} {version}") for fmt in _SHORT_NAME_FORMATS]
        yield from _build_statement_templates(
            f"CC-{terms}-{version}",
            [*texts, f"creativecommons.org/licenses/{terms}/{version}"],
        )


def read_templates(directory: Traversable) -> list[Template]:
    """Read full license texts from the `<license>.txt` files in a directory."""
    files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".txt")),
        key=lambda file: file.name,
    )
    return [
        Template(file.name.removesuffix(".txt"), file.read_text("utf-8").strip())
        for file in files
    ]


def load_default_templates() -> list[Template]:
    """Return the built-in templates, the published texts in `license_texts`, and an SPDX tag for each license."""
    templates = [
        *_generate_template_variants(),
        *read_templates(resources.files(__package__) / "license_texts"),
    ]
    names = dict.fromkeys(template.license for template in templates)
    return [
        *templates,
        *(
            tag
            for name in names
            for tag in _build_statement_templates(
                name, [f"SPDX-License-Identifier: {name}"]
            )
        ),
    ]
