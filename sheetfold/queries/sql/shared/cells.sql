valeur1, valeur2, valeur3, valeur4, valeur5, valeur6
