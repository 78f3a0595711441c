"""Extract the main text of web pages using per-host wrapper induction."""
