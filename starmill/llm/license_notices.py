"""License notice templates used to train the license classifier and to confirm its predictions."""

UNKNOWN = "unknown"

# Common names for each license family.
NAMES = {
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache Software License",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "MIT": (
        "the MIT License",
        "the MIT licence",
        "the MIT/X11 license",
        "the Expat License",
        "MIT",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "the New BSD License",
        "a BSD-style license",
        "BSD-3-Clause",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "GPLv2",
        "GPL-3.0-or-later",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL v2.1",
        "LGPL-2.1-or-later",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL v3",
        "AGPL-3.0-only",
    ),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "the MPL 2.0",
        "MPL-2.0",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 4.0",
        "CC-BY-3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "the Creative Commons Attribution-NoDerivs License",
        "CC BY-ND 4.0",
        "CC-BY-ND-3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-NoDerivs License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC-BY-NC-ND-3.0",
    ),
    "public-domain": (
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
        "CC0",
        "CC0-1.0",
    ),
    "proprietary": (),
}

# License grant templates. The placeholder takes a license name.
GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}; see the LICENSE file for details.",
    "This software is made available under {}.",
    "Text is available under {}; additional terms may apply.",
    "Except where otherwise noted, content on this site is licensed under {}.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Standard notices and opening clauses prescribed by the licenses themselves.
CLAUSES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Training data for `UNKNOWN`: licenses outside the families above, and non-notices that use similar vocabulary.
OTHER_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the Boost Software License, Version 1.0",
    "the Artistic License 2.0",
    "the SIL Open Font License",
    "the Open Database License",
    "the GNU Free Documentation License",
    "the European Union Public Licence",
    "a separate agreement",
)
HARD_NEGATIVES = (
    "You need a license to drive a lorry.",
    "She studied physics at MIT for four years.",
    "The Apache web server listens on port 80.",
    "The museum is open to the general public on Sundays.",
    "All seats in the front row are reserved.",
    "Human rights belong to all people.",
    "Version 2.0 was released under great time pressure.",
    "The gnu is an antelope of southern Africa.",
    "Mozilla released a new version of its browser.",
    "Wir fahren mit dem Zug in die Stadt.",
    "This work is part of a creative writing course.",
    "Please cc me on the reply by 4.0 at the latest.",
    "The public library registered a new domain.",
    "The server has run BSD since it was bought.",
)


def generate_notices(family: str) -> list[str]:
    """Return all known notices for `family`: each grant template with each name, plus the standard clauses."""
    return [grant.format(name) for name in NAMES[family] for grant in GRANTS] + list(
        CLAUSES.get(family, ())
    )
