"""Reference texts used to train the license scanner and confirm its predictions."""

from __future__ import annotations

from dataclasses import dataclass

SPDX_TAG = "SPDX-License-Identifier:"


@dataclass(frozen=True)
class LicenseFamily:
    """SPDX identifiers, titles and distinctive clauses of licenses with similar terms.

    An ``is_preamble`` family often precedes another family's notice, so it is not reported as an
    additional match.
    """

    name: str
    identifiers: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()
    is_preamble: bool = False

    def statements(self) -> list[str]:
        """Return the SPDX tags and clauses that identify the license without further context."""
        return [
            *(f"{SPDX_TAG} {spdx_id}" for spdx_id in self.identifiers),
            *self.clauses,
        ]

    def templates(self) -> list[str]:
        return [*self.titles, *self.statements()]


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    """Build a Creative Commons license family from ``(code, full name)`` pairs."""
    versions = ("2.0", "3.0", "4.0")
    return LicenseFamily(
        f"CC-{variants[0][0]}",
        tuple(f"CC-{code}-4.0" for code, _ in variants),
        (
            *(f"CC {code} {version}" for code, _ in variants for version in versions),
            *(f"CC {code} license" for code, _ in variants),
            *(
                f"Creative Commons {name} 4.0 International License"
                for _, name in variants
            ),
            *(f"Creative Commons {name} License" for _, name in variants),
        ),
        tuple(
            f"creativecommons.org/licenses/{code.lower()}/4.0" for code, _ in variants
        ),
    )


# Ordered by precedence, most restrictive first. A bare "All rights reserved" comes last because
# it also appears at the start of many permissive licenses.
LICENSE_FAMILIES = (
    LicenseFamily(
        "proprietary",
        clauses=(
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced",
        ),
    ),
    _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    LicenseFamily(
        "AGPL",
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    ),
    LicenseFamily(
        "GPL",
        ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
        ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"),
    ),
    LicenseFamily(
        "LGPL",
        ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"),
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ),
    ),
    _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    LicenseFamily(
        "MPL",
        ("MPL-1.1", "MPL-2.0"),
        ("Mozilla Public License", "MPL 2.0"),
        ("If a copy of the MPL was not distributed with this file",),
    ),
    LicenseFamily("EPL", ("EPL-1.0", "EPL-2.0"), ("Eclipse Public License", "EPL 2.0")),
    _creative_commons_family(("BY", "Attribution")),
    LicenseFamily(
        "Apache",
        ("Apache-2.0",),
        ("Apache License", "Apache Software License", "Apache 2.0"),
        ("you may not use this file except in compliance with the License",),
    ),
    LicenseFamily(
        "BSD",
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification",
            "Redistributions of source code must retain the above copyright notice",
        ),
    ),
    LicenseFamily(
        "MIT",
        ("MIT",),
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "shall be included in all copies or substantial portions of the Software",
        ),
    ),
    LicenseFamily(
        "ISC",
        ("ISC",),
        ("ISC License",),
        (
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
    ),
    LicenseFamily(
        "public-domain",
        ("CC0-1.0", "Unlicense"),
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    LicenseFamily(
        "rights-reserved",
        clauses=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
        is_preamble=True,
    ),
)

# Notice sentences with a placeholder for the license title.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}, version 2.0.",
    "This work is licensed under a {}.",
    "This project is made available under the {}, version 3.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "You can redistribute it and/or modify it under the terms of the {} as published.",
    "You should have received a copy of the {} along with this program.",
    "License: {}",
)

# Copyright lines that often precede a notice but do not identify its license.
COPYRIGHT_LINES = (
    "Copyright (c) 2019 The Authors.",
    "Copyright 2021 Example Ltd. All rights reserved.",
)

# Negative examples: fictional titles and prose that resemble notices but belong to no family.
UNKNOWN_TITLES = (
    "Community License",
    "Open Model Public License",
    "General Research License 1.0",
    "same terms as the original",
)
HARD_NEGATIVES = (
    "She renewed her driving license in the spring.",
    "The bar lost its license to sell wine to the general public.",
    "All seats are reserved, and the rights of passengers are limited.",
    "Human rights belong to all people.",
    "He studied at MIT and then worked on the Apache web server, Mozilla and BSD.",
    "The gnu is an antelope, and the eclipse was visible from the commons.",
    "Permission to build was granted by the council, free of charge.",
    "The domain was released to the public last year.",
    "Version 2.0 of the software was released, with source code and binary files.",
    "Please cc me on a copy of this creative work by Friday.",
)
