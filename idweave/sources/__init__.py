"""Reading link files and line feeds, writing profiles."""
