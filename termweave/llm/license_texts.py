"""Standard licence notice texts and hard negatives for the licence classifier."""

# Common licence names, by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPL-2.1"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "MPL": ("the Mozilla Public License", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense"),
}
# Phrases that precede a licence name in a notice.
GRANT_PHRASES = (
    "Licensed under",
    "This work is licensed under",
    "Released under",
    "Available under",
    "Distributed under the terms of",
    "SPDX-License-Identifier:",
)
# Excerpts from licence texts and standard headers.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}
# Synthetic sentences that share vocabulary with notices but neither grant nor reserve rights.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there",
    "The Apache web server is available under the tools menu",
    "Version 2.0 was released under a new name",
    "You need a valid license to drive this vehicle",
    "The pharmacy is licensed under state law",
    "The prisoner was released under the terms of the agreement",
    "The museum is open to the general public",
    "A gnu is a large antelope, unlike the lesser kudu",
    "Mozilla has published version 3.0 of the browser",
    "BSD and GNU tools take different options",
    "Please send the report by Monday and cc the team",
    "All seats are reserved for members",
    "Human rights belong to all people",
    "This work is a creative study of the House of Commons",
    "The attribution of this painting is subject to international debate",
    "The domain is registered to a public school",
    "Permission to park is granted free of charge to any guest",
    "The source code of this software is easy to modify",
    "Food was distributed under difficult conditions",
)
# Corpus paragraphs containing any of these may be notices, so they are excluded from the ``unknown`` examples.
LEGAL_KEYWORDS = (
    "licence",
    "license",
    "copyright",
    "rights",
    "rechte",
    "droits",
    "derechos",
    "public domain",
    "permission",
    "redistribut",
    "cc by",
    "cc0",
)
