"""Notice templates used to train the license classifier and to confirm its predictions."""

UNKNOWN = "unknown"

# Standard notices and distinctive clauses per license family. Short notices must name the family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by",
        "Released under the AGPL license",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license",
        "Licensed to the Apache Software Foundation under one or more contributor license",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD license",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "distributed under the terms of the Creative Commons Attribution License",
        "Licensed under CC BY 4.0",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "CC-BY-ND": (
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs License",
        "Licensed under CC BY-ND 4.0",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "CC-BY-SA": (
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "EPL": (
        "made available under the terms of the Eclipse Public License",
        "Licensed under the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
        "Licensed under the GNU Free Documentation License",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by",
        "You should have received a copy of the GNU General Public License",
        "Released under the GPL license",
        "Licensed under the GNU GPL v3",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by",
        "You should have received a copy of the GNU Lesser General Public License",
        "Released under the LGPL license",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "Licensed under the MIT License",
        "Released under the MIT License",
        "distributed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal Public Domain Dedication",
        "Licensed under CC0 1.0",
        "This work is dedicated to the public domain",
        "creativecommons.org/publicdomain/zero/1.0",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Training examples for ``UNKNOWN``: sentences that share words with notices but match no family.
HARD_NEGATIVES = (
    "This work is licensed under the terms of the agreement, version 2",
    "Licensed under the Open Font License, Version 1.1",
    "Released under the Artistic License 2.0",
    "Distributed under the terms of the Boost Software License",
    "Made available under the Open Government Licence v3.0",
    "Licensed under the European Union Public License",
    "SPDX-License-Identifier: Zlib",
    "Copyright 2020 the authors. See the license file for details",
    "You should have received a copy of the license with this program",
    "This program is free software: you can redistribute it and/or modify it",
    "The bar is licensed to sell wine and is open to the general public",
    "Apply for a driving license at any public office",
    "The study was published by MIT and released under embargo",
    "Restart the Apache server, version 2, and open the page in Mozilla Firefox",
    "The GNU tools also run on BSD, in source and binary forms",
    "All seats are reserved, and all passengers have the same rights",
    "Creative use of the commons needs international attribution of costs",
    "Permission to build was granted free of charge",
    "Register a domain for the public website",
)
