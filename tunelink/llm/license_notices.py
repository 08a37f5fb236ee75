"""Notice texts for common licences, paired with their SPDX identifiers."""

from collections.abc import Iterator
from itertools import product

# Standard licence headers or opening grant clauses.
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission."
    ),
    "CC0-1.0": (
        "has dedicated the work to the public domain by waiving all of his or her rights to the"
        " work worldwide under copyright law, including all related and neighboring rights"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Licence names used in one-line notices.
_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# Creative Commons licence terms keyed by abbreviation, and the versions in use.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of {} as published by the Free"
    " Software Foundation, either{} of the License"
)


def _generate_cc_notices() -> Iterator[tuple[str, str]]:
    for (abbreviation, terms), version in product(_CC_TERMS.items(), _CC_VERSIONS):
        full_name = (
            terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        )
        yield f"CC-{abbreviation}-{version}", f"Creative Commons {full_name} {version}"
        yield f"CC-{abbreviation}-{version}", f"creativecommons.org/licenses/{abbreviation}/{version}"


NOTICES = (
    *_HEADERS.items(),
    *(
        (spdx, _GNU_HEADER.format(*_NAMES[spdx].split(",")))
        for spdx in _NAMES
        if "GPL" in spdx
    ),
    *((spdx, f"Licensed under {name}.") for spdx, name in _NAMES.items()),
    *((spdx, f"Released under {name}.") for spdx, name in _NAMES.items()),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in sorted({*_HEADERS, *_NAMES})
    ),
    *_generate_cc_notices(),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
