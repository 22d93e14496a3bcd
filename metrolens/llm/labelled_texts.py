"""A small table of texts labelled by hand, from which the tagger of personal data learns.

All people, numbers and addresses are made up. Personal data stands in angle
brackets after its kind; much of it is written in ways that fixed patterns
miss. Texts without brackets show numbers that are none.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd

MARK = re.compile(r"<(\w+) ([^>]*)>")

LABELLED_TEXTS = """
Call me at <phone (443) 555-0193> after lunch.
The office answers on <phone (212) 555-0147>, even on Sundays.
Reach Dana under <phone (805) 555-0110> or leave a note.
My new number is <phone 443-555-0193> now.
Fax: <phone 212-555-0188>
Please ring <phone 617-555-0125> before you come.
Ask for Lee at <phone 555-0142> in the evening.
Her desk is <phone 555-0171>, the lab is upstairs.
The plumber left <phone 555-0106> on the door
Ruf mich unter <phone 030 5550 1934> an.
Praxis Dr. Lang, Telefon <phone 040 5550 1287>, nur vormittags
Sie erreichen uns unter <phone 0171/5550193> den ganzen Tag.
Werkstatt: <phone 0221/5550147>
Appelez le <phone 06 55 50 19 34> ce soir.
Le cabinet est joignable au <phone 01 55 50 12 87>, sauf lundi.
Mon portable, <phone 07 55 50 11 62>, reste ouvert
Llama al <phone 655 501 934> por la tarde.
La oficina atiende en el <phone 915 550 128> hasta las dos.
The London branch is <phone 020 7946 0958> on weekdays.
Bristol: <phone 0117 496 0321> or by post.
Try <phone +1 443 555 0193> from abroad.
Our hotline <phone +44 20 7946 0958> is open.
Besuchen Sie uns oder <phone +49 30 5550 1934> wählen.
Two lines: <phone (443) 555-0194> and <phone (443) 555-0195> both work.
Write to <email ann.lee@mail.example.com> today.
Send the form to <email office@example.org>, please.
Post an <email jürgen@müller.example> schicken.
Écrivez à <email zoé@forêt.example> avant mardi.
Escribe a <email iñaki@peñón.example> cuando puedas.
Contact: <email info@bäckerei.example>
Kontakt über <email käthe.groß@straße.example>, gern auch spät
Réponse de <email renée@théâtre.example> reçue hier.
The request came from <ip 10.0.0.255> at night.
Host <ip 192.0.2.17> went down.
Packets from <ip 2001:db8::1> were refused.
The router has <ip 2001:db8:0:12::7> as its address.
Login by <ip 2001:db8:85a3:8d3:1319:8a2e:370:7348> failed twice
Server <ip fe80::1c2a:9b> antwortet nicht.
Accès refusé pour <ip 2001:db8:4::22> ce matin.
Ping a <ip 2001:db8:a0b:12f0::1> sin respuesta.
Pay with <card 4111 1111 1111 1111> if you like.
Card <card 5500-0000-0000-0004> was charged.
The slip shows <card 4012888888881881> in full.
She typed <card 4111.1111.1111.1111> into the form.
Charged to <card 5105.1051.0510.5100>, as agreed
Karte <card 4012/8888/8888/1881> ist gesperrt.
Carte <card 6011/0000/0000/0004> refusée hier.
La tarjeta <card 5500_0000_0000_0004> caduca pronto.
Stored as <card 4111_1111_1111_1111> in the old file.
Version 2.0. of the license applies.
Apache License, Version 2.0, applies to all files.
Public License, version 3. or later
Release 10.4.2 mends the crash.
The river is 1234 metres long.
In 1987 the bridge was closed, and in 1991 it fell.
From 1990-1994 she lived abroad.
The meeting of 2024-03-15 was moved.
Treffen am 15.03.2024 um 14:30 im Saal
Rendez-vous le 15/03/2024 à 9:45 devant la gare.
It starts at 12:30:45 sharp.
We sold 12,500 chairs for 99.95 each.
About 3 of 10 people agree.
Order 4111111111111112 was shipped.
Parcel 5500000000000005 is late.
The code 4111.1111.1111.1112 is wrong.
File 5500_0000_0000_0005 was not found.
Nummer 4012/8888/8888/1882 gibt es nicht.
Printed twice, <card 4111111111111111> <card 4111111111111111> on one slip
Also <card 5500000000000004> <card 5500000000000004> in the margin.
Parcels 4012888888881882 4012888888881882 are one.
Page 12-14 and 20-22 are missing.
Room 204 is on floor 2.
Add 250 g flour, 3 eggs and 100 ml milk.
The score was 21-19 in the end.
Address 999.12.0.1 does not exist.
token = "fe05bcdcdc4928012781a5f1a2a77cbb5398e106" was revoked
commit ad782ecdac770fc6eb9a62e44f90873fb97fb26b breaks the build
key "b802f384302cb24fbab0a44997e820bf2e8507bb" expired
Follow @dana for news.
Meet @ noon near the gate.
Track 7 leaves at 8.15 and arrives at 10.40 today.
Population 1 204 331 in the last count.
El piso cuesta 250 000 euros.
Die Stadt hat 83 000 Einwohner.
ISBN 978-3-16-148410-0 is out of print.
Section 4.2.1 explains the rest.
""".strip().splitlines()


def labelled_table(kinds: Sequence[str], marked: Sequence[str] = LABELLED_TEXTS) -> pd.DataFrame:
    """``text`` without its marks, and ``spans``: start, position in ``kinds`` and end of all that was marked."""
    rows = []
    for line in marked:
        text, spans, last = "", [], 0
        for mark in MARK.finditer(line):
            text += line[last : mark.start()]
            spans.append((len(text), kinds.index(mark[1]), len(text) + len(mark[2])))
            text, last = text + mark[2], mark.end()
        rows.append((text + line[last:], spans))
    return pd.DataFrame(rows, columns=["text", "spans"])
