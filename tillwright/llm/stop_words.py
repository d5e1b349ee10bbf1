"""Lowercase stop words for English, French, German and Spanish."""

ENGLISH = frozenset("""
    a about after all also an and any are as at be been but by can for from had has have he her his
    i if in into is it its more no not of on one or our she so than that the their there they this
    to was we were what when which who will with would you
    """.split())
FRENCH = frozenset("""
    à au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on
    ou par pas plus pour que qui sa se ses son sont sur un une vous
    """.split())
GERMAN = frozenset("""
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im in ist mit nach nicht noch oder sich sie sind und von war wie wir wird zu
    """.split())
SPANISH = frozenset("""
    a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se
    sin sobre son su sus un una y ya
    """.split())
STOP_WORDS = ENGLISH | FRENCH | GERMAN | SPANISH
