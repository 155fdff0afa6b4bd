"""Signature rules for license detection.

Each table row contains a label and a regular expression. Patterns match normalized text: whole
lowercase words separated by single spaces, without punctuation, so "GPL-2.0" becomes ``gpl 2 0``.
A pattern must start with a keyword or an alternation of keywords such as ``(gpl|gnu)``. ``~`` is a
placeholder for the text allowed between a license name and its version number. The label ``-``
marks a negative rule, which suppresses false positives.
"""

import re
from typing import NamedTuple

MAX_RULE_WORDS = 32

_BEFORE_VERSION = "(?: licen[cs]e)? (?:version |ver |v ?)?"


class Rule(NamedTuple):
    """A license signature. ``base`` matches are reported even if another rule overrides them."""

    label: str | None
    pattern: str
    priority: int
    confidence: float
    base: bool = False

    def keywords(self) -> list[str]:
        """Return the keywords that a match can start with."""
        prefix_match = re.match(r"\(?([a-z0-9|]+)\)?(?:$| |\((?:\?:)? )", self.pattern)
        if not prefix_match:
            raise ValueError(f"The rule {self.pattern!r} does not open with a keyword.")
        return prefix_match[1].split("|")


_BASE_PHRASES = """
gpl                 gnu general public license
apache              apache license
cc-by               cc by
mit                 mit license
"""

_FAMILIES = """
afl                 academic free licen[cs]e
agpl                gnu (affero general public licen[cs]e|affero gpl|agpl)
agpl                affero (general public licen[cs]e|gpl)
agpl                agpl licen[cs]ed?
apache              apache (licence|software licen[cs]e|licen[cs]ed)
apsl                apple public source licen[cs]e
artistic            perl artistic licen[cs]e
bsd                 bsd (style |like |type )?licen[cs]ed?
bsd                 berkeley software distribution licen[cs]e
cc                  creative commons (public )?licen[cs]ed?
cc                  (licence|licencia|licenza|lizenz) creative commons
cc                  creative commons lizenz
cc-by               creative commons (attribution|namensnennung|reconocimiento|atribución)
cddl                common development and distribution licen[cs]e
cecill              cecill (free software )?licen[cs]e
cecill              licence cecill
cpl                 common public licen[cs]e
epl                 eclipse public licen[cs]e
eupl                european union public licen[cs]e
eupl                licence publique de l union européenne
gfdl                gnu (free documentation licen[cs]e|fdl)
gfdl                gnu lizenz für freie dokumentation
gpl                 gnu (general public licence|public licen[cs]e|gpl)
gpl                 general public licen[cs]e
gpl                 gpl licen[cs]ed?
gpl                 licence publique générale gnu
gpl                 licencia pública general (de )?gnu
gpl                 allgemeine öffentliche gnu lizenz
lgpl                gnu ((lesser|library) (general public licen[cs]e|gpl)|lgpl)
lgpl                (lesser|library) general public licen[cs]e
lgpl                lgpl licen[cs]ed?
lppl                latex project public licen[cs]e
mit                 mit (licence|licen[cs]ed|style licen[cs]e)
mit                 (licence|licencia|licenza) mit
mit                 expat licen[cs]e
mpl                 mozilla public licen[cs]e
npl                 netscape public licen[cs]e
odbl                open database licen[cs]e
ofl                 sil (open font licen[cs]e|ofl)
ogl                 open government licen[cs]e
osl                 open software licen[cs]e
proprietary         all rights reserved
proprietary         alle rechte vorbehalten
proprietary         tous droits réservés
proprietary         todos (los derechos|os direitos) reservados
proprietary         tutti i diritti (sono )?riservati
proprietary         proprietary (and confidential|licen[cs]e)
proprietary         end user licen[cs]e agreement
public-domain       (released|placed|dedicated) (in|into|to) the public domain
"""

_NAMES = """
0bsd                0bsd
0bsd                (bsd|zero) (zero clause|clause bsd)( licen[cs]e)?
afl-2.1             (afl|academic)( free)?~2 1
afl-3.0             (afl|academic)( free)?~3 0
agpl-3.0            gnu (affero general public|affero gpl|agpl)~3( 0)?
agpl-3.0            agpl~3( 0)?
agpl-3.0            (agplv3|agpl3)
apache-1.0          apache( software)? licen[cs]e~1 0
apache-1.1          apache( software)? licen[cs]e~1 1
apache-2.0          apache( software)? licen[cs]e~2( 0)?
apache-2.0          apache v?2( 0)? licen[cs]ed?
apache-2.0          (alv2|asl2)
apsl-2.0            (apsl|apple)( public source)? licen[cs]e~2 0
artistic-1.0        artistic~1 0
artistic-2.0        artistic~2 0
beerware            (beerware|beer)( ware)? licen[cs]e revision 42
blueoak-1.0.0       blue oak model licen[cs]e
bsd-2-clause        bsd (2|two) clause( simplified)?( licen[cs]e)?
bsd-2-clause        (simplified|freebsd)( bsd)? licen[cs]e
bsd-2-clause        two clause bsd( licen[cs]e)?
bsd-3-clause        bsd (3|three) clause( new or revised)?( licen[cs]e)?
bsd-3-clause        (new|modified|revised) bsd licen[cs]e
bsd-3-clause        three clause bsd( licen[cs]e)?
bsd-3-clause-clear  clear bsd licen[cs]e
bsd-4-clause        bsd (4|four) clause( licen[cs]e)?
bsd-4-clause        original bsd licen[cs]e
bsl-1.0             boost software licen[cs]e(~1 0)?
busl-1.1            business source licen[cs]e(~1 1)?
cc-by-2.0           cc by 2 0
cc-by-2.5           cc by 2 5
cc-by-3.0           cc by 3 0
cc-by-3.0           creative commons attribution~3 0
cc-by-4.0           cc by 4 0
cc-by-4.0           creative commons attribution~4 0
cc-by-nc            cc by nc
cc-by-nc            creative commons attribution non ?commercial
cc-by-nc            creative commons namensnennung nicht ?kommerziell
cc-by-nc-nd         cc by nc nd
cc-by-nc-nd         creative commons attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa         cc by nc sa
cc-by-nc-sa         creative commons attribution non ?commercial share ?alike
cc-by-nd            cc by nd
cc-by-nd            creative commons attribution no ?deriv(s|atives?)
cc-by-sa            cc by sa
cc-by-sa            creative commons attribution share ?alike
cc-by-sa            creative commons namensnennung weitergabe unter gleichen bedingungen
cc0-1.0             cc0( 1 0)?
cc0-1.0             (cc|creative)( commons)? zero
cddl-1.0            (cddl|common)( development and distribution)? licen[cs]e~1 0
cddl-1.1            cddl~1 1
cdla-permissive     (cdla|community)( data licen[cs]e agreement)? permissive
cdla-sharing        cdla sharing
cecill-2.1          cecill~2 1
cecill-b            cecill b
cecill-c            cecill c
cpal-1.0            common public attribution licen[cs]e
cpol-1.02           code project open licen[cs]e
ecl-2.0             educational community~2 0
edl-1.0             eclipse distribution licen[cs]e
efl-2.0             eiffel forum~2
elastic-2.0         elastic licen[cs]e~2( 0)?
epl-1.0             (epl|eclipse)( public)?~1 0
epl-2.0             (epl|eclipse)( public)?~2 0
etalab-2.0          licence ouverte( open licence)?~2 0
eupl-1.1            (eupl|european)( union public)?~1 1
eupl-1.2            (eupl|european)( union public)?~1 2
ftl                 freetype (project )?licen[cs]e
gfdl-1.2            (gfdl|gnu)( free documentation| fdl)?~1 2
gfdl-1.3            (gfdl|gnu)( free documentation| fdl)?~1 3
gpl-1.0             gnu (general public|gpl)~1( 0)?
gpl-2.0             gnu (general public|gpl)~2( 0)?
gpl-2.0             gpl~2( 0)?
gpl-2.0             (gplv2|gpl2)
gpl-2.0-or-later    gnu (general public|gpl)~2( 0)? or (any )?(later|higher|newer)
gpl-2.0-or-later    gpl~2( 0)? or (later|higher|newer)
gpl-2.0-or-later    (gplv2|gpl2) or (later|higher|newer)
gpl-3.0             gnu (general public|gpl)~3( 0)?
gpl-3.0             gpl~3( 0)?
gpl-3.0             (gplv3|gpl3)
gpl-3.0-or-later    gnu (general public|gpl)~3( 0)? or (any )?(later|higher|newer)
gpl-3.0-or-later    gpl~3( 0)? or (later|higher|newer)
gpl-3.0-or-later    (gplv3|gpl3) or (later|higher|newer)
hippocratic         hippocratic licen[cs]e
hpnd                historical permission notice and disclaimer
ipl-1.0             ibm public licen[cs]e
isc                 isc licen[cs]ed?
lal                 licence art libre
lgpl-2.0            gnu library general public~2( 0)?
lgpl-2.1            gnu (lesser general public|lesser gpl|lgpl)~2 1
lgpl-2.1            lgpl~2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            gnu (lesser general public|lesser gpl|lgpl)~3( 0)?
lgpl-3.0            lgpl~3( 0)?
lgpl-3.0            (lgplv3|lgpl3)
lppl-1.3            (lppl|latex)( project public)?~1 3[abc]?
mit-0               mit (0 licen[cs]e|no attribution)
mpl-1.1             (mpl|mozilla)( public)? licen[cs]e~1 1
mpl-2.0             mozilla public~2( 0)?
mpl-2.0             mpl~2( 0)?
ms-pl               microsoft public licen[cs]e
ms-rl               microsoft reciprocal licen[cs]e
mulanpsl-2.0        mulan (psl|permissive software)~2
ncsa                ncsa open source licen[cs]e
odbl-1.0            odbl( v?1 0)?
odc-by-1.0          open data commons attribution licen[cs]e
ofl-1.1             (ofl|sil)( open font)?~1 1
ogl-uk-3.0          open government~3 0
openrail            (openrail|creativeml)( open ?rail)? m
openssl             openssl licen[cs]e
osl-3.0             (osl|open)( software)? licen[cs]e~3 0
pddl-1.0            public domain dedication and licen[cs]e
php-3.01            php licen[cs]e~3 01
polyform            polyform (noncommercial|small business|shield|strict|perimeter)
postgresql          postgresql licen[cs]e
psf-2.0             (psf|python)( software foundation)? licen[cs]e (agreement|version 2)
public-domain       public domain mark
qpl-1.0             qpl~1 0
ruby                ruby licen[cs]e
sleepycat           sleepycat (public )?licen[cs]e
sspl-1.0            server side public licen[cs]e
unicode             unicode (inc )?licen[cs]e( agreement|~3)
unlicense           unlicense
upl-1.0             universal permissive licen[cs]e
vim                 vim licen[cs]e
w3c                 w3c software (and document )?(notice and )?licen[cs]e
wtfpl               wtfpl
x11                 x11 licen[cs]e
zlib                zlib (libpng )?licen[cs]e
zpl-2.1             zope public licen[cs]e
"""

_WORDING = """
0bsd                permission to use copy modify and or distribute this software for any purpose
                    with or without fee is hereby granted the software
agpl-3.0-or-later   gnu affero general public licen[cs]e as published by the free software
                    foundation either version 3
apache-2.0          unless required by applicable law or agreed to in writing software distributed
                    under the licen[cs]e
apache-2.0          licensed to the apache software foundation asf under one or more contributor
beerware            buy me a beer in return
bsd                 redistribution and use in source and binary forms with or without modification
bsd-3-clause        neither the name of( [^ ]+){1,12} nor the names of its contributors may be used
bsd-4-clause        all advertising materials mentioning features or use of this software must
bsl-1.0             permission is hereby granted free of charge to any person or organization
cc0-1.0             waived all copyright and related or neighbou?ring rights
fsfap               copying and distribution of this file with or without modification are permitted
gfdl                permission is granted to copy distribute and or modify this document under
gpl-2.0-or-later    gnu general public licen[cs]e as published by the free software foundation
                    either version 2
gpl-3.0-or-later    gnu general public licen[cs]e as published by the free software foundation
                    either version 3
isc                 permission to use copy modify and (or )?distribute this software for any purpose
                    with or without fee is hereby granted provided
lgpl-2.1-or-later   gnu lesser general public licen[cs]e as published by the free software
                    foundation either version 2 1
lgpl-3.0-or-later   gnu lesser general public licen[cs]e as published by the free software
                    foundation either version 3
mit                 permission is hereby granted free of charge to any person obtaining a copy
mpl-2.0             source code form is subject to the terms of the mozilla public~2 0
proprietary         (unauthorized|unauthorised) (copying|reproduction|distribution)( [^ ]+){0,10} is
                    (strictly )?prohibited
proprietary         may not be (reproduced|copied|redistributed)( [^ ]+){0,14} without( the)?
                    (prior |express )*written (permission|consent)
unlicense           free and unencumbered software released into the public domain
zlib                altered source versions must be plainly marked as such
"""

_URLS = """
agpl                gnu org licenses agpl
apache-2.0          apache org licenses license 2 0
apache-2.0          opensource org licenses? apache 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0
cc-by               creativecommons org licenses by
cc-by-nc            creativecommons org licenses by nc
cc-by-nc-nd         creativecommons org licenses by nc nd
cc-by-nc-sa         creativecommons org licenses by nc sa
cc-by-nd            creativecommons org licenses by nd
cc-by-sa            creativecommons org licenses by sa
cc0-1.0             creativecommons org publicdomain zero
epl                 eclipse org legal epl
gfdl                gnu org (licenses|copyleft) fdl
gpl                 gnu org (licenses|copyleft)( old licenses)? gpl
lgpl                gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
mit                 opensource org licenses? mit
mpl-2.0             mozilla org mpl 2 0
odbl                opendatacommons org licenses odbl
public-domain       creativecommons org publicdomain mark
unlicense           unlicense org
"""

# SPDX identifiers that are too ambiguous to match without the SPDX-License-Identifier tag.
_SPDX_TAGS = """
apache-2.0          spdx license identifier apache 2 0
bsl-1.0             spdx license identifier bsl 1 0
busl-1.1            spdx license identifier busl 1 1
cddl-1.0            spdx license identifier cddl 1 0
isc                 spdx license identifier isc
mit                 spdx license identifier mit
mit-0               spdx license identifier mit 0
mpl-1.1             spdx license identifier mpl 1 1
ms-pl               spdx license identifier ms pl
psf-2.0             spdx license identifier (psf|python) 2 0
sspl-1.0            spdx license identifier sspl 1 0
upl-1.0             spdx license identifier upl 1 0
zlib                spdx license identifier zlib
"""

_NEGATIONS = """
-                   (not|never) (licen[cs]ed|released|distributed|available) under( the| an?)? [^ ]+
-                   (not|never) (covered|governed) by( the| an?)? [^ ]+
-                   (compatible|incompatible) with( the)? (gnu|[al]?gpl(v[23])?|apache|mit|bsd|cc)
-                   (formerly|previously) (licen[cs]ed|released) under( the| an?)? [^ ]+
"""


def parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    """Parse a rule table (see the module docstring). Indented lines continue the previous line."""
    rules = []
    for line in re.sub(r"\n +", " ", table).strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        pattern = pattern.replace("~", _BEFORE_VERSION)
        rules.append(
            Rule(None if label == "-" else label, pattern, priority, confidence, base)
        )
    return rules


RULES = (
    *parse_rules(_NEGATIONS, priority=6, confidence=0.0),
    *parse_rules(_SPDX_TAGS, priority=5, confidence=1.0),
    *parse_rules(_WORDING, priority=4, confidence=0.95),
    *parse_rules(_NAMES, priority=3, confidence=0.9),
    *parse_rules(_URLS, priority=2, confidence=0.8),
    *parse_rules(_BASE_PHRASES, priority=1, confidence=0.7, base=True),
    *parse_rules(_FAMILIES, priority=1, confidence=0.6),
)
