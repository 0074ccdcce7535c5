"""Common HTML tags, class names and ids that identify page sections."""

# Common class and id names, grouped by page section.
WRAPPER_NAMES = (
    "page wrapper container site layout row outer inner wrap main content".split()
)
ARTICLE_NAMES = (
    """article post entry story content main main-content post-content entry-content
    article-body story-body text blog-post hentry articleBody prose""".split()
)
BODY_NAMES = (
    "body text section lead intro para paragraph block chapter rich-text".split()
)
# Maps each boilerplate type to its semantic tag and common class and id names.
BOILERPLATE = {
    "menu": (
        "nav",
        "nav navbar menu navigation breadcrumbs topnav pagination pager toolbar tabs",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar banner branding logo hdr head",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom copyright legal contentinfo colophon foot ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget complementary rail popular trending aside secondary",
    ),
    "notice": (
        "dialog",
        "cookie consent notice alert gdpr popup modal disclaimer cookie-banner",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsor sponsored promo ad-slot adbox banner",
    ),
    "form": ("form", "newsletter subscribe signup search login form comment-form"),
    "comments": (
        "",
        "comments comment-list discussion replies responses reader-comments respond",
    ),
    "links": (
        "nav",
        "related share social tags recommended read-more related-posts sharing",
    ),
}
