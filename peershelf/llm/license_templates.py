"""Templates of common licence notices.

Square brackets mark required phrases, such as the version, that distinguish a template from similar ones.
"""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text with the SPDX identifier and category (`terms`) of the licence it declares.

    A match is overruled if the same document grants a licence whose identifier starts with `yields_to`.
    """

    license: str
    terms: str
    text: str
    yields_to: str | None = None


def _license_templates(spdx_id: str, terms: str, *texts: str) -> list[LicenseTemplate]:
    """Build templates for the given notice texts and for common references to the SPDX identifier."""
    id_references = (
        f"[SPDX-License-Identifier: {spdx_id}]",
        f"[License: {spdx_id}]",
        f"[{spdx_id} License]",
    )
    return [LicenseTemplate(spdx_id, terms, text) for text in (*texts, *id_references)]


def _license_family_templates(
    code: str, name: str, terms: str, versions: str, *patterns: str
) -> Iterator[LicenseTemplate]:
    """Yield templates for each version's name and `patterns`, plus a fallback for a missing or unknown version."""
    for version in versions.split():
        texts = (
            pattern.format(code=code, name=name, version=version)
            for pattern in ("[{name} {version}]", *patterns)
        )
        spdx_id = f"{code}-{version}"
        if _SHORT_NOTICE in patterns:
            yield from (
                LicenseTemplate(spdx_id, terms, text)
                for text in (*texts, f"[SPDX-License-Identifier: {spdx_id}]")
            )
        else:
            yield from _license_templates(spdx_id, terms, *texts)
    yield LicenseTemplate(f"LicenseRef-{code}", terms, f"[{name}]", f"{code}-")


# Only for unambiguous licence codes, where a bare "GPLv3" counts as a notice.
_SHORT_NOTICE = "[{code} {version}]"
_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free Software "
    "Foundation, either [version {version} of the License], or (at your option) any later version."
)

# Code, full name and category of each Creative Commons licence.
_CREATIVE_COMMONS_VARIANTS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

# Grant clauses of licences that are usually quoted in full.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the [Software without restriction], including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so"
)
_APACHE = (
    'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, [are permitted provided] that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "[All advertising materials] mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used "
    "to [endorse or promote] products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is "
    "hereby granted"
)
_ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, [including commercial applications], and "
    "to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software "
    "must not be misrepresented; you must not claim that you wrote the original software."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at"
)

TEMPLATES = (
    *_license_templates("MIT", "permissive", _MIT),
    *_license_templates("MIT-0", "permissive", "[MIT No Attribution]"),
    *_license_templates("BSD-2-Clause", "permissive", _BSD, "[2-Clause BSD]"),
    *_license_templates(
        "BSD-3-Clause", "permissive", f"{_BSD} 3. {_BSD_ENDORSEMENT}", "[3-Clause BSD]"
    ),
    *_license_templates(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
        "[4-Clause BSD]",
    ),
    *_license_templates("0BSD", "permissive", _ISC),
    *_license_templates(
        "ISC",
        "permissive",
        f"{_ISC}, [provided that the above] copyright notice and this permission notice",
    ),
    *_license_templates("Zlib", "permissive", _ZLIB),
    *_license_templates(
        "Unlicense",
        "permissive",
        "This is [free and unencumbered] software released into the public domain.",
    ),
    *_license_templates(
        "CC0-1.0",
        "permissive",
        "[CC0 1.0 Universal]",
        "[creativecommons.org/publicdomain/zero/1.0]",
    ),
    *_license_family_templates(
        "Apache",
        "Apache License",
        "permissive",
        "1.0 1.1 2.0",
        "[apache.org/licenses/LICENSE-{version}]",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    *_license_family_templates("BSL", "Boost Software License", "permissive", "1.0"),
    *_license_family_templates(
        "MPL", "Mozilla Public License", "copyleft", "1.0 1.1 2.0"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    *_license_family_templates("EPL", "Eclipse Public License", "copyleft", "1.0 2.0"),
    *_license_family_templates(
        "CDDL",
        "Common Development and Distribution License",
        "copyleft",
        "1.0 1.1",
        _SHORT_NOTICE,
    ),
    *_license_family_templates(
        "EUPL",
        "European Union Public Licence",
        "copyleft",
        "1.0 1.1 1.2",
        _SHORT_NOTICE,
    ),
    *_license_family_templates(
        "GPL",
        "GNU General Public License",
        "copyleft",
        "1.0 2.0 3.0",
        _SHORT_NOTICE,
        _GNU_NOTICE,
    ),
    *_license_family_templates(
        "LGPL",
        "GNU Lesser General Public License",
        "copyleft",
        "2.0 2.1 3.0",
        _SHORT_NOTICE,
        _GNU_NOTICE,
    ),
    *_license_family_templates(
        "AGPL",
        "GNU Affero General Public License",
        "copyleft",
        "1.0 3.0",
        _SHORT_NOTICE,
        _GNU_NOTICE,
    ),
    *_license_family_templates(
        "GFDL",
        "GNU Free Documentation License",
        "copyleft",
        "1.1 1.2 1.3",
        _SHORT_NOTICE,
    ),
    *(
        template
        for code, name, terms in _CREATIVE_COMMONS_VARIANTS
        for template in _license_family_templates(
            f"CC-{code}",
            f"Creative Commons {name}",
            terms,
            "1.0 2.0 2.5 3.0 4.0",
            _SHORT_NOTICE,
        )
    ),
    LicenseTemplate("NOASSERTION", "unknown", "[SPDX-License-Identifier:]"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "restricted",
        "[All rights reserved.]",
        yields_to="",
    ),
)
