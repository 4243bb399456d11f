"""Signature rules for licence and copyright statements, in order of priority.

A rule is ``label | keyword | pattern``. Patterns are regular expressions over texts in
lower case whose words are joined by single spaces, so ``Apache-2.0`` reads ``apache 2 0``.
They match whole words. A rule is tried only on texts that have its keyword as a word.
"""

from __future__ import annotations

from typing import NamedTuple


#: Label of statements that name no known licence, and the weight from which rules name one.
UNKNOWN = "unknown-license"
NAMED = 0.8


class Rule(NamedTuple):
    rank: int
    label: str
    keyword: str
    pattern: str
    #: How surely a match states terms of use.
    weight: float


#: Identifiers that files carry for machines.
TAGS = r"""
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
apache-1.1 | spdx | spdx license identifier apache 1 1
apache-2.0 | spdx | spdx license identifier apache 2 0
gpl-2.0 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
0bsd | spdx | spdx license identifier 0bsd
isc | spdx | spdx license identifier isc
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2.0 | spdx | spdx license identifier mpl 2 0
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
cddl-1.0 | spdx | spdx license identifier cddl 1 [01]
eupl-1.2 | spdx | spdx license identifier eupl 1 2
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
zlib | spdx | spdx license identifier zlib
bsl-1.0 | spdx | spdx license identifier bsl 1 0
artistic-2.0 | spdx | spdx license identifier artistic 2 0
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-4.0 | spdx | spdx license identifier cc by 4 0
cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
postgresql | spdx | spdx license identifier postgresql
"""

#: Licences by name, with and without version.
NAMES = r"""
agpl-3.0 | affero | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?
agpl-3.0 | agplv3 | (?:gnu )?agplv3
agpl | affero | (?:gnu )?affero general public license
lgpl-2.0 | library | (?:gnu )?library general public license(?: version 2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?
lgpl-2.1 | lgplv2 | (?:gnu )?lgplv2(?: 1)?
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl
gpl-1.0 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gfdl-1.2 | documentation | (?:gnu )?free documentation license (?:version|v) ?1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation license (?:version|v) ?1 3
gfdl | documentation | (?:gnu )?free documentation license
gfdl | gfdl | (?:gnu )?gfdl
gpl-classpath | classpath | (?:with )?(?:the )?classpath exception
apache-1.0 | apache | apache (?:software )?license (?:version |v ?)?1 0
apache-1.1 | apache | apache (?:software )?license (?:version |v ?)?1 1
apache-2.0 | apache | apache (?:software )?license (?:version |v ?)?2(?: 0)?
apache-2.0 | apache | apache (?:version |v ?)?2 0(?: license)?
apache | apache | apache (?:software )?license
mit-0 | attribution | mit no attribution
mit | mit | (?:the )?mit(?: x11| expat| style)? licen[cs]e
mit | expat | (?:the )?expat licen[cs]e
x11 | x11 | (?:the )?x11 licen[cs]e
0bsd | bsd | (?:bsd )?zero clause bsd(?: license)?
bsd-2-clause | bsd | (?:simplified|freebsd|(?:2|two) clause) bsd(?: license)?
bsd-2-clause | bsd | bsd (?:2|two) clause(?: simplified)?(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised|(?:3|three) clause) bsd(?: license)?
bsd-3-clause | bsd | bsd (?:3|three) clause(?: new| revised)*(?: license)?
bsd-4-clause | bsd | (?:original|old|(?:4|four) clause) bsd(?: license)?
bsd-4-clause | bsd | bsd (?:4|four) clause(?: license)?
bsd | bsd | bsd(?: style)? licen[cs]e
isc | isc | (?:the )?isc licen[cs]e
mpl-1.0 | mozilla | mozilla public license (?:version |v ?)?1 0
mpl-1.1 | mozilla | mozilla public license (?:version |v ?)?1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v ?)?2(?: 0)?
mpl-2.0 | mpl | mpl (?:version |v ?)?2(?: 0)?
mpl | mozilla | mozilla public license
epl-1.0 | eclipse | eclipse public license (?:version |v ?)?1 0
epl-2.0 | eclipse | eclipse public license (?:version |v ?)?2 0
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: (?:version |v ?)?1 0)?
cpl-1.0 | common | common public license(?: (?:version |v ?)?1 0)?
ipl-1.0 | ibm | ibm public license(?: (?:version |v ?)?1 0)?
cddl-1.0 | cddl | cddl(?: (?:version |v ?)?1 [01])?
cddl-1.0 | development | common development and distribution license(?: (?:version |v ?)?1 [01])?
cpal-1.0 | attribution | common public attribution license(?: (?:version |v ?)?1 0)?
eupl-1.1 | eupl | eupl (?:version |v ?)?1 1
eupl-1.2 | eupl | eupl (?:version |v ?)?1 2
eupl | european | european union public licen[cs]e(?: (?:version |v ?)?1 [0-2])?
cecill-2.1 | cecill | cecill (?:license )?(?:version |v ?)?2 1
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cecill | cecill | cecill(?: license)?
artistic-1.0 | artistic | artistic license (?:version |v ?)?1 0
artistic-2.0 | artistic | artistic license (?:version |v ?)?2 0
artistic | artistic | artistic license
bsl-1.0 | boost | boost software license(?: (?:version |v ?)?1 0)?
busl-1.1 | business | business source license(?: (?:version |v ?)?1 [01])?
sspl-1.0 | server | server side public license(?: (?:version |v ?)?1(?: 0)?)?
elastic-2.0 | elastic | elastic license(?: (?:version |v ?)?2(?: 0)?)?
polyform | polyform | polyform (?:noncommercial|small business|free trial|shield|perimeter|strict)(?: license)?(?: 1 0 0)?
commons-clause | clause | commons clause(?: license)?(?: condition)?
prosperity | prosperity | prosperity public license(?: 3 0 0)?
parity | parity | parity public license(?: 7 0 0)?
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e(?: version 2)?
ijg | jpeg | independent jpeg group s? ?license
openssl | openssl | openssl licen[cs]e
ssleay | ssleay | ssleay licen[cs]e
curl | curl | curl licen[cs]e
php-3.01 | php | php license(?: (?:version |v ?)?3 0?1)?
python-2.0 | python | (?:python software foundation|psf) license(?: (?:version |v ?)?2(?: 0)?)?
python-2.0 | psf | psf license(?: (?:version |v ?)?2(?: 0)?)?
ruby | ruby | ruby license
postgresql | postgresql | postgresql licen[cs]e
unicode | unicode | unicode (?:license|terms of use)(?: v3)?
w3c | w3c | w3c software(?: and document)?(?: notice and)? license
ncsa | illinois | university of illinois(?: ncsa)?(?: open source)? license
ncsa | ncsa | ncsa(?: open source)? license
afl-3.0 | academic | academic free license(?: (?:version |v ?)?3 0)?
osl-3.0 | osl | osl (?:version |v ?)?3 0
osl-3.0 | open | open software license(?: (?:version |v ?)?3 0)?
ecl-2.0 | educational | educational community license(?: (?:version |v ?)?2 0)?
ms-pl | microsoft | microsoft public license(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal license(?: ms rl)?
apsl-2.0 | apple | apple public source license(?: (?:version |v ?)?2 0)?
sleepycat | sleepycat | sleepycat licen[cs]e
vim | vim | vim licen[cs]e
beerware | beer | (?:the )?beer ware license(?: revision 42)?
wtfpl | wtfpl | wtfpl(?: (?:version |v ?)?2)?
wtfpl | fuck | do what the fuck you want to public license(?: (?:version |v ?)?2)?
unlicense | unlicense | (?:the )?unlicense
hippocratic | hippocratic | hippocratic license(?: (?:version |v ?)?[23] [01])?
json | evil | the software shall be used for good not evil
mulan-2.0 | mulan | mulan (?:psl|permissive software license)(?: (?:version |v ?)?2)?
upl-1.0 | universal | universal permissive license(?: (?:version |v ?)?1 0)?
blueoak-1.0.0 | oak | blue oak model license(?: 1 0 0)?
ofl-1.1 | ofl | (?:sil )?ofl(?: (?:version |v ?)?1 [01])?
ofl-1.1 | font | (?:sil )?open font license(?: (?:version |v ?)?1 [01])?
ubuntu-font-1.0 | ubuntu | ubuntu font licen[cs]e(?: (?:version |v ?)?1 0)?
odbl-1.0 | odbl | odbl(?: (?:version |v ?)?1 0)?
odbl-1.0 | database | open database license(?: odbl)?(?: (?:version |v ?)?1 0)?
odc-by-1.0 | odc | odc by(?: (?:version |v ?)?1 0)?
odc-by-1.0 | data | open data commons attribution license(?: (?:version |v ?)?1 0)?
pddl-1.0 | domain | (?:open data commons )?public domain dedication and license(?: pddl)?
ogl-3.0 | government | open government licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
etalab-2.0 | etalab | (?:etalab )?(?:licence ouverte|open licen[cs]e)(?: etalab)?(?: (?:version |v ?)?2 0)?
cdla-permissive | community | community data license agreement permissive(?: (?:version )?[12] 0)?
cdla-sharing | community | community data license agreement sharing(?: (?:version )?1 0)?
openrail | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m| \+\+)?(?: license)?
rail | rail | responsible ai license
d-fsl | deutsche | deutsche freie software lizenz
"""

#: Creative Commons, from the most to the least specific.
COMMONS = r"""
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-2.0 | cc | cc by nc 2 [05]
cc-by-nc | cc | cc by nc
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd | cc | cc by nd
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-2.0 | cc | cc by sa 2 [05]
cc-by-sa | cc | cc by sa
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.0 | cc | cc by 2 [05]
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-sa | creative | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?
cc-by | creative | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?
cc0-1.0 | creative | creative commons zero(?: (?:version |v ?)?1 0)?
cc | creative | creative commons(?: public)? licen[cs]e
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1-4] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] [05])?
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] [05])?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
"""

#: Sentences of licence texts that are quoted without the licence's name.
CLAUSES = r"""
mit | sublicense | permission is hereby granted free of charge to any person obtaining a copy of this software(?: and associated documentation files)?
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | binary | redistribution and use in source and binary forms with or without modification are permitted
bsd | binary | redistributions in binary form must reproduce the above copyright notice
bsd | redistributions | redistributions of source code must retain the above copyright notice
bsd-3-clause | endorse | (?:neither the name of .{1,80}? )?may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
apache-2.0 | apache | you may obtain a copy of the license at(?: https?)? www apache org licenses license 2 0
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
gpl | gnu | you should have received a copy of the gnu general public license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license(?: (?:version |v ?)?2 0)?
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
bsl-1.0 | boost | distributed under the boost software license(?: version 1 0)?
public-domain | domain | (?:released|dedicated|placed) (?:in)?to the public domain
public-domain | domain | (?:is|are) in the public domain
public-domain | domain | public domain dedication
no-warranty | warranty | without any warranty without even the implied warranty of merchantability(?: or fitness for a particular purpose)?
no-warranty | warranty | (?:is )?provided as is without warranty of any kind
no-warranty | merchantability | warranties of merchantability(?: and)? fitness for a particular purpose
"""

#: Rights kept or limited, without a licence.
RIGHTS = r"""
non-commercial | commercial | (?:for )?non ?commercial (?:use|purposes?) only
non-commercial | commercial | not for commercial use
non-commercial | noncommercial | (?:for )?noncommercial (?:use|purposes?) only
research-only | research | (?:for )?research (?:use|purposes?) only
research-only | academic | (?:for )?academic (?:use|purposes?) only
educational-only | educational | (?:for )?educational (?:use|purposes?) only
personal-only | personal | (?:for )?personal use only
internal-only | internal | (?:for )?internal use only
evaluation-only | evaluation | (?:for )?evaluation (?:use|purposes?) only
proprietary | proprietary | proprietary and confidential
proprietary | confidential | confidential and proprietary
proprietary | proprietary | proprietary licen[cs]e
proprietary | license | end user license agreement
proprietary | eula | eula
proprietary | reproduction | (?:unauthori[sz]ed )?reproduction (?:or distribution )?(?:is )?(?:strictly )?prohibited
proprietary | reproduced | (?:no part of .{1,60}? )?may (?:not )?be reproduced(?: .{1,80}?)? without (?:the )?(?:prior )?(?:written )?(?:permission|consent)
proprietary | redistribution | (?:no redistribution|redistribution is (?:not permitted|prohibited))
no-ai-training | training | (?:may|must) not be used (?:for|to) (?:train|training)(?: .{1,40}?)? (?:ai|models?)
no-mining | mining | no text (?:and|or) data mining
some-rights | reserved | some rights reserved
no-rights | reserved | no rights reserved
copyleft | copyleft | copyleft(?: all wrongs reserved)?
dual-licensed | dual | dual licen[cs]ed(?: under)?
used-by-permission | permission | (?:used|reprinted|reproduced) (?:by|with) permission
crown-copyright | crown | crown copyright
copyright | copyright | copyright (?:c |© )?(?:by )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})*
copyright | copyright | copyright (?:notice|holders?|owners?)
"""

#: Statements that name no known licence.
MENTIONS = r"""
unknown-license | licensed | (?:dual |re)?licen[cs]ed under(?: the)?(?: terms of)?
unknown-license | released | released under(?=(?: [^ ]+){1,5}? licen[cs]e )
unknown-license | license | (?:see|read) (?:the )?(?:accompanying )?(?:file )?license(?: txt| md)?(?: file)? for (?:details|more information|terms)
unknown-license | license | under the terms of (?:the|this) license
unknown-license | license | license agreement
unknown-license | licence | licence agreement
terms | terms | terms (?:of (?:use|service)|and conditions)
"""


def _read() -> list[Rule]:
    found = []
    for weight, table in ((1.0, TAGS), (0.9, NAMES), (0.9, COMMONS), (0.8, CLAUSES), (0.6, RIGHTS), (0.3, MENTIONS)):
        for line in table.strip().splitlines():
            label, keyword, pattern = line.split(" | ", 2)
            found.append(Rule(len(found), label, keyword, pattern, weight))
    return found


RULES = _read()
