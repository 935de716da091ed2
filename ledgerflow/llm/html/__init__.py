"""Extract the main text of web pages by inferring each site's template."""
