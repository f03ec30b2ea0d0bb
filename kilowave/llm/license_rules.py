"""Signatures of software, document and data licenses.

Texts are matched as lower-case words with one space between them, so
``Apache License, Version 2.0`` reads ``apache license version 2 0``.
"""

# label, a word that every match holds, how the license is named.  A license comes
# before those whose name is a part of its own.
NAMES = r"""
agpl-3-or-later | affero | gnu affero general public license (?:version |v)?3(?: 0)? or (?:any )?later(?: version)?
agpl-3 | affero | gnu affero general public license (?:version |v)?3(?: 0)?
agpl-3 | agpl | (?:gnu )?agpl (?:v ?)?3(?: 0)?(?: only)?
agpl-3 | agplv3 | (?:gnu )?agplv3
agpl-1 | affero | affero general public license (?:version |v)?1(?: 0)?
agpl | affero | (?:gnu )?affero general public license
lgpl-3-or-later | lesser | gnu lesser general public license (?:version |v)?3(?: 0)? or (?:any )?later(?: version)?
lgpl-3 | lesser | gnu lesser general public license (?:version |v)?3(?: 0)?
lgpl-3 | lgpl | (?:gnu )?lgpl (?:v ?)?3(?: 0)?(?: only)?
lgpl-2.1-or-later | lesser | gnu lesser general public license (?:version |v)?2 1 or (?:any )?later(?: version)?
lgpl-2.1 | lesser | gnu lesser general public license (?:version |v)?2 1
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:v ?)?2 1(?: only)?
lgpl-2 | library | gnu library general public license(?: (?:version |v)?2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl(?: license)?
gpl-3-or-later | general | gnu general public license (?:version |v)?3(?: 0)? or (?:any )?later(?: version)?
gpl-3 | general | gnu general public license (?:version |v)?3(?: 0)?
gpl-3 | gpl | (?:gnu )?gpl (?:v ?)?3(?: 0)?(?: only)?
gpl-3 | gplv3 | (?:gnu )?gplv3
gpl-2-or-later | general | gnu general public license (?:version |v)?2(?: 0)? or (?:any )?later(?: version)?
gpl-2 | general | gnu general public license (?:version |v)?2(?: 0)?
gpl-2 | gpl | (?:gnu )?gpl (?:v ?)?2(?: 0)?(?: only)?
gpl-2 | gplv2 | (?:gnu )?gplv2
gpl-1 | general | gnu general public license (?:version |v)?1(?: 0)?
gpl | general | gnu general public license
gfdl-1.3 | documentation | gnu free documentation license (?:version |v)?1 3
gfdl-1.2 | documentation | gnu free documentation license (?:version |v)?1 2
gfdl | documentation | gnu free documentation license
apache-2 | apache | apache(?: software)? licen[cs]e (?:version |v)?2(?: 0)?
apache-2 | apache | apache 2(?: 0)?(?: licen[cs]e)?
apache-1.1 | apache | apache(?: software)? license (?:version |v)?1 1
apache-1 | apache | apache(?: software)? license (?:version |v)?1(?: 0)?
apache | apache | apache(?: software)? licen[cs]e
mit-0 | mit | mit no attribution(?: license)?
mit-0 | mit | mit 0(?: license)?
mit | mit | (?:the )?mit licen[cs]e
mit | expat | (?:the )?expat licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd-4 | bsd | (?:original|4 clause|four clause) bsd licen[cs]e
bsd-4 | bsd | bsd 4 clause(?: licen[cs]e)?
bsd-3-no-nuclear | nuclear | bsd 3 clause no nuclear license
bsd-3-clear | clear | (?:bsd 3 clause clear|clear bsd) license
bsd-3 | bsd | (?:new|modified|revised|3 clause|three clause) bsd licen[cs]e
bsd-3 | bsd | bsd 3 clause(?: licen[cs]e)?
bsd-2-patent | patent | bsd 2 clause plus patent license
bsd-2 | bsd | (?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e
bsd-2 | bsd | bsd 2 clause(?: licen[cs]e)?
bsd-1 | bsd | bsd 1 clause(?: license)?
bsd-0 | bsd | zero clause bsd license
bsd-0 | 0bsd | 0bsd(?: license)?
bsd | bsd | bsd(?: style)? licen[cs]e
isc | isc | isc licen[cs]e
mpl-2 | mozilla | mozilla public license (?:version |v)?2(?: 0)?
mpl-2 | mpl | mpl (?:v ?)?2(?: 0)?
mpl-1.1 | mozilla | mozilla public license (?:version |v)?1 1
mpl-1 | mozilla | mozilla public license (?:version |v)?1 0
mpl | mozilla | mozilla public license
epl-2 | eclipse | eclipse public license (?:version |v)?2(?: 0)?
epl-1 | eclipse | eclipse public license (?:version |v)?1(?: 0)?
epl | eclipse | eclipse public license
edl-1 | eclipse | eclipse distribution license(?: (?:version |v)?1(?: 0)?)?
cddl-1.1 | distribution | common development and distribution license (?:version |v)?1 1
cddl-1.1 | cddl | cddl (?:version |v)?1 1
cddl-1 | distribution | common development and distribution license(?: (?:version |v)?1(?: 0)?)?
cpl-1 | common | common public license(?: (?:version |v)?1(?: 0)?)?
cpal-1 | attribution | common public attribution license(?: (?:version |v)?1(?: 0)?)?
eupl-1.2 | european | european union public licen[cs]e (?:version |v)?1 2
eupl-1.1 | european | european union public licen[cs]e (?:version |v)?1 1
eupl | european | european union public licen[cs]e
ipl-1 | ibm | ibm public license(?: (?:version |v)?1(?: 0)?)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
osl-3 | open | open software license(?: (?:version |v)?3(?: 0)?)?
afl-3 | academic | academic free license(?: (?:version |v)?3(?: 0)?)?
artistic-2 | artistic | artistic license (?:version |v)?2(?: 0)?
artistic-1 | artistic | artistic license (?:version |v)?1(?: 0)?
artistic | artistic | artistic license
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng license
bsl-1 | boost | boost software license(?: (?:version |v)?1(?: 0)?)?
busl-1.1 | business | business source license(?: (?:version |v)?1 1)?
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl(?: (?:version |v)?2)?
python-2 | python | python software foundation license(?: (?:version |v)?2)?
php-3 | php | php license(?: (?:version |v)?3(?: 01?)?)?
ruby | ruby | ruby license
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl license
ofl-1.1 | font | (?:sil )?open font license(?: (?:version |v)?1 1)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license
qpl-1 | q | q public license(?: (?:version |v)?1(?: 0)?)?
vim | vim | vim license
w3c | w3c | w3c software(?: notice and)? license
upl-1 | universal | universal permissive license(?: (?:version |v)?1(?: 0)?)?
ecl-2 | educational | educational community license(?: (?:version |v)?2(?: 0)?)?
blueoak-1 | oak | blue oak model license(?: 1 0 0)?
mulan-2 | mulan | mulan permissive software license(?: (?:version |v)?2)?
sspl-1 | server | server side public license(?: (?:version |v)?1)?
elastic-2 | elastic | elastic license(?: (?:version |v)?2(?: 0)?)?
polyform | polyform | polyform (?:noncommercial|small business|shield|strict) license(?: 1 0 0)?
openrail-m | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: license)?
openrail-m | rail | (?:bigscience |creativeml )?open rail(?: m)?(?: license)?
cc0-1 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd | nd | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc | nc | cc by nc(?: [1-4] [05])?
cc-by-nd | nd | cc by nd(?: [1-4] [05])?
cc-by-sa | sa | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
cc-by-nc-nd | noncommercial | creative commons attribution noncommercial no deriv(?:ative)?s(?: works)?
cc-by-nc-nd | commercial | creative commons attribution non commercial no deriv(?:ative)?s(?: works)?
cc-by-nc-nd | noderivatives | creative commons attribution noncommercial noderivatives
cc-by-nc-sa | sharealike | creative commons attribution non ?commercial sharealike
cc-by-nc-sa | share | creative commons attribution non ?commercial share alike
cc-by-nc | commercial | creative commons attribution non commercial
cc-by-nc | noncommercial | creative commons attribution noncommercial
cc-by-nd | noderivatives | creative commons attribution noderivatives
cc-by-nd | derivatives | creative commons attribution no derivatives
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-sa | share | creative commons attribution share alike
cc-by | attribution | creative commons attribution
cc | creative | creative commons(?: public)? licen[cs]e
odbl-1 | database | open(?: data commons open)? database license(?: (?:version |v)?1(?: 0)?)?
odc-by-1 | commons | open data commons attribution license(?: (?:version |v)?1(?: 0)?)?
pddl-1 | dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive | community | community data license agreement permissive(?: (?:version |v)?[12](?: 0)?)?
cdla-sharing | community | community data license agreement sharing(?: (?:version |v)?1(?: 0)?)?
ogl-3 | government | open government licen[cs]e(?: (?:version |v)?3(?: 0)?)?
"""

# label, a word that every match holds, wording of the license text or its address.
WORDINGS = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4 | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3 | endorse | neither the names? of .{3,120}? may be used to endorse or promote products derived from this software
bsd | redistributions | redistributions of source code must retain the above copyright notice
zlib | misrepresented | the origin of this software must not be misrepresented
apache-2 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license
mpl-2 | form | this source code form is subject to the terms of the mozilla public license v 2 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
bsl-1 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
public-domain | domain | (?:released|dedicated|placed) (?:in ?to|in|to) the public domain
all-rights-reserved | reserved | (?:copyright|©) .{0,80}?all rights reserved
mit | opensource | opensource org licenses? mit(?: license)?
bsd-3 | opensource | opensource org licenses? bsd 3 clause
bsd-2 | opensource | opensource org licenses? bsd 2 clause
apache-2 | apache | apache org licenses license 2 0
gpl-3 | gnu | gnu org licenses (?:old licenses )?gpl 3 0
gpl-2 | gnu | gnu org licenses (?:old licenses )?gpl 2 0
gpl | gnu | gnu org licenses gpl
lgpl | gnu | gnu org licenses lgpl
agpl-3 | gnu | gnu org licenses agpl
gfdl | gnu | gnu org licenses fdl
mpl-2 | mozilla | mozilla org (?:en us )?mpl 2 0
cc0-1 | creativecommons | creativecommons org publicdomain zero
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
"""

# Phrases that always count, whatever else is found around them.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def rows(table: str) -> list[tuple[str, str, str]]:
    return [tuple(part.strip() for part in line.split(" | ")) for line in table.strip().splitlines()]
