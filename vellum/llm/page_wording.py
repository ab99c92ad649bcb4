"""Typical wording of the parts of a web page, from which training pages are made up."""

from __future__ import annotations

#: What the parts around a main text say, by the kind of part, in English, German, Spanish and French.
OTHER_WORDING = {
    "nav": """Home | About us | Contact us | Products | Services | News | Sport | Weather | Shop | Login | Register | Menu
        Next page | Previous page | Back to top | Skip to content | All categories | Archive | Help | Startseite | Über uns | Kontakt
        Inicio | Quiénes somos | Contacto | Accueil | À propos | Nous contacter""",
    "header": "Your daily news | Welcome to our site | The official site | Home | Search | Sign in | Menu | Subscribe now",
    "footer": """© 2024 Example Ltd. All rights reserved. | Copyright 2019 by the publisher | Terms of use | Privacy policy | Imprint | Sitemap
        Follow us on social media | Powered by our own software | Impressum | Datenschutz | Alle Rechte vorbehalten | Aviso legal
        Todos los derechos reservados | Mentions légales | Tous droits réservés""",
    "aside": """Related articles | You may also like | Most popular | Most read | Trending now | Recommended for you | Latest posts
        More from this author | Share this article | Share on social media | Tags | Read more | Das könnte Sie auch interessieren
        Artículos relacionados | À lire aussi""",
    "dialog": """We use cookies to improve your experience on this website. | This site uses cookies. | Accept all cookies | Reject all
        Manage your cookie preferences | By continuing to browse you agree to our use of cookies. | Accept | Please enable JavaScript.
        Our privacy policy has changed. | You have reached your limit of free articles. | Wir verwenden Cookies. | Alle akzeptieren
        Utilizamos cookies. | Aceptar todas | Nous utilisons des cookies. | Tout accepter""",
    "div": """Advertisement | Advertisement: buy one and get one free | Sponsored | Sponsored content by our partner | Paid partnership
        Save 20% today | Order now with free shipping | Shop now | Buy now | Limited offer, ends soon | Try it free for 30 days
        Best deals and lowest prices | Download our app | Anzeige | Werbung | Publicidad | Publicité""",
    "form": """Subscribe to our newsletter | Enter your email address | Your name | Password | Forgot your password? | Sign in | Sign up
        Submit | Send | Search this site | Newsletter abonnieren | Suscríbete | S'abonner""",
    "section": """Leave a reply | Post a comment | Log in to comment | Reply | Report | Anna says: | Tom wrote 2 days ago: | Posted by a guest
        Great article, thanks for sharing! | Nice post! | I totally agree with you. | I disagree. | Thanks, this helped me a lot.
        You are so wrong about this. | Love it! | Same here, lol. | Could you write more about this? | First!""",
}

#: Headings over readers' comments.
COMMENT_HEADINGS = "Comments | 1 comment | 3 comments | 24 comments | 5 replies | Reader comments | Join the discussion | Kommentare | Comentarios | Commentaires"

#: Running text. Some of it speaks of the same things as the parts around it.
PROSE = """The town lies on a river and was first mentioned in a letter of the bishop.
    She was born in the north and moved to the capital when she was nine years old.
    In the spring the birds return to the lake, where they stay until the first frost.
    He said that the new bridge would be open by the end of the year.
    The results show that the method works well for small samples, but not for large ones.
    It is not known who built the tower or what it was used for.
    After the war many of the houses were built again from the old stones.
    Mix the flour with the butter, add two eggs and bake the cookies for twelve minutes.
    The company had to pay a fine because its website stored cookies without asking.
    Her comments on the plan were sharp, and the minister did not reply.
    They placed an advertisement in the paper and sold the boat within a week.
    The share of people who read the news in print has fallen since then.
    As the earlier studies have shown, these cells grow faster when they are kept warm.
    Then the water rises, and with it the salt that had been lying on the ground.
    If the number is even, it can be divided by two, which gives the next one.
    Most of them had never seen the sea before that day.
    This was not the first time that it had happened, and all of these rooms were empty by then.
    You can still see how your own family would have used it to save work and time.
    We have read more about it since, and our best guess is that nobody had a name for it.
    Die Stadt liegt an einem Fluss und wurde im Jahr darauf von den Truppen besetzt.
    Er sagte, dass die Brücke nicht vor dem Ende des Jahres fertig werde.
    La ciudad está junto al río y fue fundada por los monjes que llegaron del norte.
    Ella dijo que no había visto nunca una casa como aquella.
    La ville se trouve au bord du fleuve et elle a été fondée par des moines.
    Il a dit que le pont ne serait pas ouvert avant la fin de l'année."""


def phrases(wording: str) -> list[str]:
    """The phrases of one of the texts above."""
    return [phrase.strip() for line in wording.splitlines() for phrase in line.split("|")]
