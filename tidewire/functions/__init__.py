"""Column functions (``Column -> Column``) shared by the operators."""
