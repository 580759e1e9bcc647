"""Report tables and analyses built on the silver layer and the star schema."""
