"""Licence notice text used to build matching templates and training examples."""

import re
from collections.abc import Iterator
from itertools import cycle, product
from typing import NamedTuple

# Labels for a notice outside the known licence families and for a paragraph with no notice.
UNKNOWN = "unknown"
NO_LICENSE = "none"
# Label for a notice that grants no rights. Such a notice often precedes a licence grant.
PROPRIETARY = "proprietary"

# Licence names and aliases by family.
FAMILY_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL", "AGPLv3"),
    "Apache": (
        "the Apache License",
        "the Apache Software License",
        "the Apache 2.0 License",
        "Apache",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the 2-clause BSD License",
        "a BSD-style license",
        "BSD",
    ),
    "CC-BY": (
        "CC BY",
        "a Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "CC-BY-ND": ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-SA": ("CC BY-SA", "a Creative Commons Attribution-ShareAlike License"),
    "EPL": ("the Eclipse Public License", "EPL"),
    "GFDL": ("the GNU Free Documentation License", "GFDL"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPL", "GPLv3"),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "LGPL",
        "LGPLv3",
    ),
    "MIT": ("the MIT License", "the Expat License", "an MIT-style license", "MIT"),
    "MPL": ("the Mozilla Public License", "MPL"),
    "public-domain": ("CC0", "the CC0 Public Domain Dedication", "the Unlicense"),
}

# Groups of families with overlapping names. A paragraph is assigned at most one family per group.
RELATED_FAMILIES = (
    ("AGPL", "GFDL", "GPL", "LGPL"),
    ("CC-BY", "CC-BY-NC", "CC-BY-ND", "CC-BY-SA"),
)

_LABEL_TEMPLATE = "License: {}"
# Sentence templates that declare a named licence.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "Text is available under {}.",
    "Published under {}.",
    "Use of this source code is governed by {}.",
    "This file is subject to the terms of {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    _LABEL_TEMPLATE,
    "SPDX-License-Identifier: {}",
)
VERSIONS = ("", " 4.0", ", Version 2.0", ", version 3", " v2.1 or later")

# Standard passages that identify a family without naming it.
PASSAGES = {
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "Released into the public domain.",
        "CC0 1.0 Universal",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
        "surrenders all of Affirmer's Copyright and Related Rights",
    ),
    UNKNOWN: (
        "You may make and give away verbatim copies of the source form without restriction, provided that you "
        "duplicate all of the original copyright notices",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
    ),
}
# Text that commonly surrounds a notice in the same paragraph.
CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2020 The Authors. {}",
    "Copyright 2020 The Authors. All rights reserved. {}",
    "{} It can be found in the LICENSE file.",
    "{} See the LICENSE file for details.",
    "This program is free software. {}",
    "{} You may not use this file except in compliance with the License.",
)

# Licences outside the known families, used to train and calibrate the unknown class.
OTHER_LICENSE_NAMES = (
    "the Academic Free License",
    "the Artistic License",
    "the Boost Software License",
    "the Business Source License",
    "the Common Development and Distribution License",
    "the European Union Public Licence",
    "the LaTeX Project Public License",
    "the Open Data Commons Attribution License",
    "the Open Font License",
    "the Open Government Licence",
    "the Server Side Public License",
    "the zlib License",
    "a commercial license",
    "CDDL",
    "ODbL",
    "WTFPL",
)

# Hard negatives: text that shares vocabulary with notices but grants no licence.
MENTION_TEMPLATES = (
    "We compared {} with other options.",
    "What does {} mean?",
    "If you want that, use {} instead of this License.",
    "You have permission to link or combine any covered work with a work licensed under version 3 of {}.",
    "A secondary license means either {} or any later version.",
    "The name refers to version 3 of {}.",
    "These terms are compatible with {}.",
)
_VERBS = ("licensed", "released", "distributed", "available", "published")
_SUBJECTS = ("This work is", "This project is", "Text is")
# These differ from grants only by the negation, which forces the model to put weight on it.
NEGATION_TEMPLATES = tuple(
    f"{subject} {negation} {verb} under {{}}."
    for (negation, verb), subject in zip(
        product(("not", "no longer", "never"), _VERBS), cycle(_SUBJECTS)
    )
)
# Words that distinguish a licence mention from a grant.
MENTION_CUES = frozenset(
    "combine compared compatible instead longer means never refers was were".split()
)
NEGATIVE_EXAMPLES = (
    "She studied at MIT and then worked on the Apache web server.",
    "A driving license is required to rent the car.",
    "The restaurant is licensed to sell wine.",
    "The album was released under a different title.",
    *(
        f"The book was {verb} under {circumstance}."
        for verb, circumstance in product(
            _VERBS[1:], ("a pen name", "another title", "the new regime", "pressure")
        )
    ),
    "The island is governed by a council.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and human rights are the subject of the talk.",
    "The new version of the software is available for download.",
    "This work is about the creative use of the commons.",
    "You need permission to copy or modify this file.",
    "The library published its documentation in the same domain.",
    "The eclipse was a lesser event than the project had hoped.",
    "Aid was distributed under the terms of the agreement.",
    "The source code is in a text file, and the binary is provided with it.",
    "They replied by mail and cc'd the authors for details.",
)


class Example(NamedTuple):
    """A labelled paragraph. Examples with the same ``origin`` stay together in the train/holdout split."""

    label: str
    text: str
    origin: str


class Template(NamedTuple):
    """Reference text that confirms a class. A match needs every word of ``name`` and the linking phrase ``link``."""

    label: str
    text: str
    name: str = ""
    link: str = ""

    @classmethod
    def of_sentence(cls, family: str, template: str, name: str) -> "Template":
        if template == _LABEL_TEMPLATE:
            name = re.sub("^(the|an?) ", "", name)
            return cls(
                family,
                template.format(name),
                name,
                template.format(re.split("[ -]", name)[0]),
            )
        return cls(
            family,
            template.format(name),
            name,
            re.search("under|governed|subject|Identifier", template)[0],
        )


def _title_templates() -> Iterator[Template]:
    """Yield templates for the titles of full licence texts."""
    for family, names in FAMILY_NAMES.items():
        for name in (
            name.removeprefix("the ")
            for name in names
            if re.fullmatch("the .* License", name)
        ):
            yield Template(family, f"{name} Version 2", name, "License Version")


def templates() -> Iterator[Template]:
    """Yield all templates for each class. Sentence templates for the unknown class omit the licence name."""
    yield from (
        Template(UNKNOWN, template.format(""))
        for template in NOTICE_TEMPLATES
        if template != _LABEL_TEMPLATE
    )
    for family, names in FAMILY_NAMES.items():
        yield from (
            Template.of_sentence(family, template, name)
            for template, name in product(NOTICE_TEMPLATES, names)
        )
    for label, passages in PASSAGES.items():
        yield from (Template(label, passage) for passage in passages)
    yield from _title_templates()


def built_in_examples() -> Iterator[Example]:
    """Yield known and unknown licence notices with varying versions and contexts, plus negative examples."""
    licenses = [
        (family, name)
        for family, names in (FAMILY_NAMES | {UNKNOWN: OTHER_LICENSE_NAMES}).items()
        for name in names
    ]
    for i, ((label, name), template) in enumerate(product(licenses, NOTICE_TEMPLATES)):
        notice = template.format(name + VERSIONS[i % len(VERSIONS)])
        context = CONTEXT_TEMPLATES[i // len(VERSIONS) % len(CONTEXT_TEMPLATES)]
        for text in dict.fromkeys([template.format(name), context.format(notice)]):
            yield Example(label, text, name if label == UNKNOWN else text)
    passages = [
        (label, text)
        for label, texts in (PASSAGES | {NO_LICENSE: NEGATIVE_EXAMPLES}).items()
        for text in texts
    ]
    for label, passage, *_ in [*passages, *_title_templates()]:
        for context in CONTEXT_TEMPLATES[: 2 if label == NO_LICENSE else None]:
            yield Example(label, context.format(passage), context.format(passage))
    for (_, name), mention in product(licenses, MENTION_TEMPLATES + NEGATION_TEMPLATES):
        yield Example(NO_LICENSE, mention.format(name), mention.format(name))
