"""Text templates for common licenses and license notices, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Matching ignores case and punctuation."""

    license: str
    family: str
    text: str


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_LICENSE_TEXTS = {
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
    ("CC0-1.0", "public_domain"): ["CC0 1.0"],
    ("LicenseRef-Public-Domain", "public_domain"): [
        "dedicated to the public domain",
        "work is in the public domain",
    ],
    ("MIT", "permissive"): [
        _MIT,
        "under the MIT License",
        "under the terms of the MIT License",
    ],
    ("ISC", "permissive"): [_ISC, "under the ISC License"],
    ("BSD-2-Clause", "permissive"): [_BSD_CONDITIONS, "BSD 2-Clause License"],
    ("BSD-3-Clause", "permissive"): [
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
        "BSD 3-Clause License",
    ],
    ("Apache-2.0", "permissive"): [
        _APACHE,
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    ("BSL-1.0", "permissive"): ["Boost Software License, Version 1.0"],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    ("EPL-2.0", "copyleft"): ["Eclipse Public License 2.0"],
    ("LicenseRef-All-Rights-Reserved", "reserved"): ["All rights reserved."],
}

# SPDX identifier, full name and version of the GNU licenses.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
)

# Short name, full name and family of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

_LICENSE_TEXTS |= {
    (spdx_id, "copyleft"): [
        f"{name}, version {version}",
        _GNU_GRANT.format(name=name, version=version),
    ]
    for spdx_id, name, version in _GNU
}
_LICENSE_TEXTS |= {
    (f"CC-{short_name}-{version}", family): [
        f"CC {short_name} {version}",
        f"Creative Commons {name} {version}",
    ]
    for short_name, name, family in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
}

TEMPLATES = tuple(
    LicenseTemplate(spdx_id, family, text)
    for (spdx_id, family), texts in _LICENSE_TEXTS.items()
    for text in (
        texts
        if spdx_id.startswith(("CC", "LicenseRef"))
        else [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    )
)

# At least one of these substrings appears near any license statement.
TRIGGER_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
)

# Words whose insertion or deletion changes which license a statement refers to, or negates it.
DISTINGUISHING_WORDS = frozenset(
    """affero apache boost bsd commercial documentation eclipse except gnu isc lesser library mit mozilla nc nd never
    no noderivatives noderivs non noncommercial not only sa sharealike""".split()
)
